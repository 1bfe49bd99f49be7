"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnull, lit, struct
from pyspark.sql.types import DecimalType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, adding each one's name as the leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as the last step before returning a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def block_predicate_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into the expressions that compute these columns.

    Spark would otherwise inline an expensive expression into every predicate that uses its result.
    """
    return df.select(inline(array(struct("*"))))


def count_null_cells(columns: Iterable[Column | str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return reduce(add, (isnull(column).cast("bigint") for column in columns), lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
