"""Size-based heuristics for choosing execution plans. These never affect results."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from clinicstar.sources.scratch import stage


class Limit(Enum):
    """Session config keys for tuning the operators, with their defaults."""

    # Row count at which a group is split across multiple tasks.
    HOT_GROUP_ROWS = "spark.clinicstar.hotGroupRows", 50_000
    # Input below this size fits in a single task, so hot key detection is skipped.
    SMALL_INPUT_BYTES = "spark.clinicstar.smallInputBytes", 10 * 1024 * 1024
    # Maximum row count for broadcasting file or key lists. For scale, 100 TB is 800,000 file splits.
    BROADCAST_ROWS = "spark.clinicstar.broadcastRows", 2_000_000

    def __init__(self, setting: str, default: int):
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


def source_bytes(df: DataFrame) -> int:
    """Return the total source file size without running a job. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the source size of ``df`` is below the small-input threshold."""
    return source_bytes(df) < Limit.SMALL_INPUT_BYTES.of(df.sparkSession)


def spark_would_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within Spark's auto-broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def stage_for_skew_detection(df: DataFrame) -> DataFrame:
    """Stage ``df`` before hot key detection, unless it is small enough to skip detection."""
    return df if is_small(df) else stage(df)


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast.

    Spark's own threshold is far too conservative when the alternative is shuffling a full history.
    """
    return is_small(stored_df) or stored_df.count() < Limit.BROADCAST_ROWS.of(
        stored_df.sparkSession
    )
