"""Join the treatment and appointment streams, regardless of which side arrives first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from clinicstar.concurrency import run_concurrently
from clinicstar.jobs.deliveries import CleanedFeedStore
from clinicstar.operators.frames import union_with_label, union_all
from clinicstar.plans.star import TREATMENT_TOTALS
from clinicstar.plans.totals import sum_contributions, compute_total_deltas
from clinicstar.schema import APPOINTMENTS, DIM_APPOINTMENT, TREATMENTS, Table
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.tables import Tables
from clinicstar.streaming.base import StreamJob

_OUTPUT_COLUMNS = ["appointment_id", "patient_id", *TREATMENT_TOTALS]
_TOTALS_TABLE = Table(
    "totals",
    tuple(field for field in DIM_APPOINTMENT.fields if field.name in _OUTPUT_COLUMNS),
)


class VisitCosts(StreamJob):
    """Maintains treatment totals for each cleaned appointment.

    Treatments are aggregated by appointment ID on arrival. Until the appointment arrives, its
    totals row has a null ``patient_id`` and is excluded from the result.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._feeds = [
            CleanedFeedStore(spark, root, feed) for feed in (APPOINTMENTS, TREATMENTS)
        ]
        self._totals = ChangeLog(
            spark, f"{root}/totals", _TOTALS_TABLE.exact_schema, [_TOTALS_TABLE.key]
        )

    def prepare(self, streams: Tables) -> DataFrame:
        return union_with_label(
            {store.feed.name: streams[store.feed.name] for store in self._feeds}, "feed"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        tasks = [
            partial(
                store.absorb, batch_df.filter(col("feed") == store.feed.name), version
            )
            for store in self._feeds
        ]
        appointment_changes_df, treatment_changes_df = run_concurrently(
            self.spark, tasks
        )
        inserted_df = appointment_changes_df.filter("sign = 1").selectExpr(
            "appointment_id", "patient_id AS booked"
        )
        changes_df = union_all(
            [inserted_df, compute_total_deltas(treatment_changes_df)]
        )
        existing_df = self._totals.matching(
            changes_df.select("appointment_id"), before=version
        )
        patient_id = coalesce(F.max("booked"), F.max("patient_id")).alias("patient_id")
        self._totals.overwrite_keys(
            version, sum_contributions(union_all([existing_df, changes_df]), patient_id)
        )

    def read(self) -> DataFrame:
        return self._totals.read().filter(isnotnull("patient_id"))

    def held(self) -> DataFrame:
        """Return the treatment totals that have no matching appointment yet."""
        return self._totals.read().filter("patient_id IS NULL AND treatment_count > 0")
