"""Skew-resistant running totals, extremes and previous values.

Regular groups use a plain window. Hot groups are range-partitioned into chunks across tasks; each
chunk is windowed separately and then combined with a one-row aggregate of the preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    desc,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clinicstar.operators.skew import HotGroups, find_hot_groups, max_splits
from clinicstar.sources.scratch import stage


@dataclass(frozen=True)
class Earlier:
    """An aggregate over the preceding rows of a group, excluding the current row."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False

    @classmethod
    def total(cls, value: Column | str) -> "Earlier":
        """Sum ``value`` over the preceding rows (0 for the first row)."""
        return cls(
            value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
        )

    @classmethod
    def count(cls) -> "Earlier":
        """Count the preceding rows."""
        return cls.total(lit(1))

    @classmethod
    def highest(cls, value: Column | str) -> "Earlier":
        """Take the maximum ``value`` of the preceding rows (null for the first row)."""
        return cls(value, F.max, greatest)

    @classmethod
    def nearest(cls, value: Column | str) -> "Earlier":
        """Take the last non-null ``value`` of the preceding rows."""
        return cls(
            value, lambda col: last(col, ignorenulls=True), coalesce, needs_order=True
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Earlier],
    *,
    descending: bool = False,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add ``columns``, each aggregated over the preceding rows with the same ``keys``.

    ``order`` should be unique within a group, because tied rows cannot be split across chunks.
    """
    if hot is None:
        hot = find_hot_groups(rows, keys)
    window = _preceding_rows_window(keys, order, descending)
    window_exprs = {
        name: agg.combine(agg.fold(agg.value).over(window), lit(None))
        for name, agg in columns.items()
    }
    if not hot:
        return rows.withColumns(window_exprs)
    marked = hot.mark(rows, keys)
    # Range boundaries vary between evaluations, so materialize the chunk assignment on disk.
    chunks = stage(
        marked.filter("_pieces > 1")
        .drop("_pieces")
        .repartitionByRange(
            min(sum(hot.pieces.values()), max_splits(rows)), *keys, *order
        )
        .withColumn("_chunk", spark_partition_id())
    )
    unskewed = marked.filter("_pieces = 1").drop("_pieces").withColumns(window_exprs)
    return unskewed.unionByName(
        _running_aggregate_by_chunk(chunks, keys, order, columns, descending)
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate_by_chunk(
    chunks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Earlier],
    descending: bool,
) -> DataFrame:
    def aggregate_chunk(agg: Earlier) -> Column:
        if not agg.needs_order:
            return agg.fold(agg.value)
        sort_key = when(isnotnull(agg.value), struct(*order))
        return (min_by if descending else max_by)(agg.value, sort_key)

    chunk_keys = ["_chunk", *keys]
    summaries = chunks.groupBy(chunk_keys).agg(
        *(aggregate_chunk(agg).alias(name) for name, agg in columns.items())
    )
    preceding_chunks = _preceding_rows_window(keys, ["_chunk"], descending)
    carry_exprs = {
        f"_carried_{name}": agg.fold(name).over(preceding_chunks)
        for name, agg in columns.items()
    }
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*chunk_keys).alias("_piece")
    # Only a group continuing from the previous chunk needs a carry-over: at most one row per chunk.
    continuation_flag = {"_goes_on": F.count("*").over(preceding_chunks) > 0}
    continuing_groups = summaries.withColumns(carry_exprs | continuation_flag).filter(
        "_goes_on"
    )
    carry_df = broadcast(continuing_groups.select(join_key, *carry_exprs))
    window = _preceding_rows_window(chunk_keys, order, descending)
    result_exprs = {
        name: agg.combine(agg.fold(agg.value).over(window), F.col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    joined = chunks.select("*", join_key).join(carry_df, "_piece", "left")
    return joined.withColumns(result_exprs).drop("_chunk", "_piece", *carry_exprs)
