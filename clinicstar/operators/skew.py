"""Detect hot keys and salt joins to mitigate data skew.

Placeholder IDs such as "walk-in patient" or "duty desk" can account for a third of a feed. Adaptive
query execution does not split them when one side of the join was just aggregated on the join key,
which is the usual case here, so they are salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from clinicstar.operators.sizing import Limit, is_small, spark_would_broadcast

# Hot keys are tracked by hash bucket, so any number of them can be covered while the bucket
# table stays below 10 MB.
_HASH_BUCKETS = 2**20
_SAMPLES_PER_HOT_GROUP = 100
_MIN_SPLITS = 4
_SPLITS_PER_TASK = 4
_SPLITS_PER_HOT_GROUP = 16


@dataclass(frozen=True)
class HotGroups:
    """Hash buckets of hot keys, each mapped to a split count based on its group size.

    This only affects partitioning. Results are the same for any set of keys.
    """

    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def mark(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each key's split count as ``_pieces`` (1 for keys that are not hot)."""
        split_counts = pa.table(
            {"_slot": list(self.pieces), "_pieces": list(self.pieces.values())}
        )
        buckets_df = broadcast(rows.sparkSession.createDataFrame(split_counts))
        marked = rows.join(buckets_df, _hash_bucket(keys) == col("_slot"), "left")
        return marked.drop("_slot").withColumn("_pieces", coalesce("_pieces", lit(1)))


def _hash_bucket(keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(lit(0), *keys), lit(_HASH_BUCKETS))


def max_splits(rows: DataFrame) -> int:
    """Return the split count beyond which shuffle tasks would be no better balanced."""
    return _SPLITS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def find_hot_groups(rows: DataFrame, keys: Sequence[Column | str]) -> HotGroups:
    """Estimate which groups are hot in one scan of the key columns, shuffling only a small sample."""
    if is_small(rows):
        return HotGroups()
    row_threshold = Limit.HOT_GROUP_ROWS.of(rows.sparkSession)
    sample_threshold = min(row_threshold, _SAMPLES_PER_HOT_GROUP)
    hot_buckets = (
        rows.sample(sample_threshold / row_threshold, seed=0)
        .groupBy(xxhash64(lit(0), *keys), _hash_bucket(keys).alias("slot"))
        .count()
        .filter(f"count >= {sample_threshold}")
        .groupBy("slot")
        .agg(F.max("count"))
        .toArrow()
    )
    sample_counts = dict(zip(*hot_buckets.to_pydict().values(), strict=True))
    split_size = max(
        sample_threshold / _SPLITS_PER_HOT_GROUP,
        sum(sample_counts.values()) / max_splits(rows),
    )
    return HotGroups(
        {
            bucket: max(math.ceil(n / split_size), _MIN_SPLITS)
            for bucket, n in sample_counts.items()
        }
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotGroups | None = None,
    deal_by: str = "*",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, salting hot keys.

    Salting is skipped if Spark would broadcast the table. Otherwise, rows with a hot key are salted
    with a hash of the ``deal_by`` column (all columns by default), which is deterministic across
    task retries. Only the lookup rows for hot keys are replicated, once per salt value.
    Pass ``hot`` to avoid scanning ``rows`` when the hot keys are known from a cheaper source.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup is inner, left, semi or anti, not {how!r}")
    if (is_small(rows) if hot is None else not hot) or spark_would_broadcast(table):
        hot = HotGroups()
    elif hot is None:
        hot = find_hot_groups(rows, keys)
    if not hot:
        return rows.join(table, list(keys), how)
    salted = hot.mark(rows, keys).withColumn("_salt", pmod(F.hash(deal_by), "_pieces"))
    replicated = hot.mark(table, keys).withColumn(
        "_salt", expr("explode(sequence(0, _pieces - 1))")
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )
