"""Apply billing corrections by upserting the latest valid record for each treatment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from clinicstar.jobs.deliveries import DeliveryCounter
from clinicstar.plans.cleaning import valid_rows
from clinicstar.schema import TREATMENTS
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.scratch import stage


class CorrectedTreatments:
    """Stores treatments under ``root``, each with its highest ``row_seq`` and ``version_count``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{TREATMENTS.exact_schema}, row_seq bigint, version_count bigint"
        self._treatments = ChangeLog(
            spark, f"{root}/treatments", schema, [TREATMENTS.key]
        )
        # Incrementing version counts is not idempotent, so track the rows already counted.
        self._counted = ChangeLog(
            spark, f"{root}/counted_rows", "row_seq bigint", ["row_seq"]
        )
        self._deliveries = DeliveryCounter(spark, f"{root}/deliveries")

    def upsert(self, raw_df: DataFrame) -> None:
        """Insert new treatments and update existing ones, ignoring rows already processed."""
        with self._deliveries.next_version() as version:
            valid_df = stage(
                valid_rows(raw_df, TREATMENTS).select(*TREATMENTS.columns, "row_seq")
            )
            processed_df = stage(
                self._counted.matching(valid_df.select("row_seq"), before=version)
            )
            new_df = (
                valid_df
                if processed_df.isEmpty()
                else stage(valid_df.join(processed_df, "row_seq", "anti"))
            )
            updates_df = new_df.withColumn("version_count", lit(1))
            existing_df, conflicting_df, non_conflicting_df = self._treatments.rivals(
                updates_df, before=version
            )
            versions_df = existing_df.unionByName(conflicting_df)
            merged_df = versions_df.groupBy(TREATMENTS.key).agg(
                max_by(struct(*new_df.columns), "row_seq").alias("latest"),
                F.sum("version_count").alias("version_count"),
            )
            latest_df = merged_df.select("latest.*", "version_count").unionByName(
                non_conflicting_df
            )
            self._treatments.overwrite_keys(version, latest_df)
            self._counted.overwrite_keys(version, new_df)

    def read(self) -> DataFrame:
        return self._treatments.read(before=self._deliveries.completed())
