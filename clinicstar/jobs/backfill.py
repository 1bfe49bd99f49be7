"""Partition the appointment dimension by month and backfill months with late-arriving data."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clinicstar.operators.dedup import keep_last
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.star import VISIT_ORDER, dim_appointment
from clinicstar.schema import APPOINTMENTS, DIM_APPOINTMENT, TREATMENTS
from clinicstar.sources.folders import Location
from clinicstar.sources.scratch import scratch_scope, stage
from clinicstar.sources.tables import (
    Tables,
    empty_table,
    replace_partitions,
    replace_table,
)

_MONTH_COLUMN = "appointment_month"


def select_backfill_visits(visits_df: DataFrame, months: Collection[str]) -> DataFrame:
    """Return the visits in the target months, plus the lookback rows needed for overlap flags.

    An overlap flag depends only on the previous visit, which can be in any month. The lookback rows
    are each affected patient's latest non-target visit before each target month.
    """
    month_col = col(_MONTH_COLUMN)
    target_df = visits_df.filter(month_col.isin(list(months)))
    next_target_month = coalesce(
        *(when(month_col < month, month) for month in sorted(months)), lit(None)
    )
    earlier_df = visits_df.filter(
        ~month_col.isin(list(months)) & (month_col < max(months, default=""))
    )
    dedup_keys = ["patient_id", "_next_chosen"]
    latest_df = keep_last(
        earlier_df.withColumn("_next_chosen", next_target_month),
        dedup_keys,
        struct(*VISIT_ORDER),
    )
    lookback_df = latest_df.join(
        target_df.select("patient_id").distinct(), "patient_id", "semi"
    )
    return target_df.unionByName(lookback_df.drop("_next_chosen"))


@dataclass(frozen=True)
class MonthlyAppointments:
    """The appointment dimension stored at ``folder``, partitioned by month."""

    spark: SparkSession
    folder: str

    @scratch_scope()
    def store(self, raw_feeds: Tables) -> None:
        """Build the dimension from the raw feeds and overwrite the whole table."""
        feeds = CleanFeeds(raw_feeds, staged=[APPOINTMENTS])
        visits_df = dim_appointment(feeds.visits, feeds.unlinked(TREATMENTS))
        replace_table(visits_df, self.folder, _MONTH_COLUMN)

    @scratch_scope()
    def restate(self, raw_feeds: Tables, months: Collection[str]) -> None:
        """Rebuild the given ``YYYY-MM`` partitions, leaving all other partitions untouched."""
        feeds = CleanFeeds(raw_feeds, staged=[APPOINTMENTS])
        is_target_month = col(_MONTH_COLUMN).isin(list(months))
        visits_df = stage(select_backfill_visits(feeds.visits, months))
        target_ids_df = visits_df.filter(is_target_month).select("appointment_id")
        treatments_df = feeds.join_parents(TREATMENTS, target_ids_df, "semi")
        rebuilt_df = dim_appointment(visits_df, treatments_df).filter(is_target_month)
        replace_partitions(rebuilt_df, self.folder, _MONTH_COLUMN)

        # The partition overwrite skips months that no longer have rows, so clear those explicitly.
        written_months = {
            month
            for (month,) in visits_df.filter(is_target_month)
            .select(_MONTH_COLUMN)
            .distinct()
            .collect()
        }
        existing_partitions = Location(self.spark, self.folder).names()
        empty_df = empty_table(self.spark, DIM_APPOINTMENT.exact_schema).drop(
            _MONTH_COLUMN
        )
        for month in set(months) - written_months:
            if f"{_MONTH_COLUMN}={month}" in existing_partitions:
                replace_table(empty_df, f"{self.folder}/{_MONTH_COLUMN}={month}")

    def read(self) -> DataFrame:
        df = self.spark.read.schema(DIM_APPOINTMENT.exact_schema).parquet(self.folder)
        return df.select(DIM_APPOINTMENT.columns)
