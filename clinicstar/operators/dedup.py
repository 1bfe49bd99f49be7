"""Deduplication and top-k selection by key.

Duplicates are dropped map-side before the shuffle, so even a heavily skewed key sends its
reducer only one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit, min_by, pmod, struct


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``."""

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    conf = df.sparkSession.conf
    # Up to this threshold Spark itself keeps only k rows per group in each map task.
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_k(df, *keys, pmod(F.hash(*df.columns), lit(num_salts)))
    return take_top_k(df, *keys)


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. For a stream, keep the lowest seen so far."""
    if df.isStreaming:
        first_row = min_by(struct(*df.columns), order)
        return df.groupBy(*keys).agg(first_row.alias("_kept")).select("_kept.*")
    return top_k_per_group(df, keys, [asc(order)], 1, "_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Keep the row with the highest ``order`` per key."""
    return top_k_per_group(df, keys, [desc(order)], 1, "_place").drop("_place")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
