"""Streaming jobs that clean treatments and monitor feed data quality.

Both jobs aggregate in Spark's state store and write only the rows that a batch changed. The stored
table is read only for compaction. ``build_session`` configures RocksDB to keep the state on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from clinicstar.functions.parsing import present_text
from clinicstar.operators.frames import count_null_cells
from clinicstar.plans.cleaning import deduplicate_valid_rows, parse, rejection_reason
from clinicstar.plans.profiling import run_report_per_feed
from clinicstar.schema import TREATMENTS, Table
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.tables import Tables
from clinicstar.streaming.base import StreamJob


class CleanTreatments(StreamJob):
    """Deduplicates treatments, keeping the valid row with the lowest ``row_seq``, however late."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{TREATMENTS.exact_schema}, row_seq bigint"
        self._treatments = ChangeLog(
            spark, f"{root}/treatments", schema, [TREATMENTS.key]
        )

    def prepare(self, streams: Tables) -> DataFrame:
        return deduplicate_valid_rows(
            streams[TREATMENTS.name].drop("received_at"), TREATMENTS
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._treatments.overwrite_keys(version, batch_df)

    def read(self) -> DataFrame:
        return self._treatments.read()


class QualityMonitor(StreamJob):
    """Counts rows, missing values and invalid records by feed and arrival date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "table_name string, arrival_day date,"
            " row_count bigint, missing_values bigint, invalid_records bigint"
        )
        keys = ["table_name", "arrival_day"]
        self._days = ChangeLog(spark, f"{root}/daily_quality", schema, keys)

    def prepare(self, streams: Tables) -> DataFrame:
        def check_row_quality(raw_df: DataFrame, feed: Table) -> DataFrame:
            missing_count = count_null_cells(map(present_text, feed.columns))
            return parse(raw_df.withColumn("gaps", missing_count), feed).select(
                col("received_at").cast("date").alias("arrival_day"),
                "gaps",
                rejection_reason(feed).alias("reason"),
            )

        daily_groups = run_report_per_feed(streams, check_row_quality).groupBy(
            self._days.keys
        )
        return daily_groups.agg(
            count("*").alias("row_count"),
            F.sum("gaps").alias("missing_values"),
            count("reason").alias("invalid_records"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._days.overwrite_keys(version, batch_df)

    def read(self) -> DataFrame:
        return self._days.read().withColumn(
            "invalid_share", expr("invalid_records / row_count")
        )
