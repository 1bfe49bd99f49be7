"""Determine which overlap flags need recomputing after an incremental batch.

A flag depends only on the patient's previous visit. A change in one month therefore affects nothing
beyond the patient's next month with a visit, and recomputing it only requires looking back to their
previous such month. This avoids re-sorting the full history of a placeholder patient, who appears
in every batch.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr, lag, lead

from clinicstar.jobs.deliveries import CleanedFeedStore
from clinicstar.operators.frames import sum_or_zero, union_all
from clinicstar.operators.sizing import stage_for_skew_detection
from clinicstar.plans.star import with_previous_visit
from clinicstar.schema import APPOINTMENTS
from clinicstar.sources.changelog import IncrementalCounts
from clinicstar.sources.scratch import stage

PATIENT_MONTH = ["patient_id", "appointment_month"]


class CalendarState(CleanedFeedStore):
    """Stores cleaned appointments and their incremental counts per patient and month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, APPOINTMENTS)
        schema = "patient_id bigint, appointment_month string"
        self.by_month = IncrementalCounts(
            spark, f"{root}/appointments_by_month", schema
        )

    def absorb(self, raw_df: DataFrame, version: int) -> DataFrame:
        changes_df = super().absorb(raw_df, version)
        self.by_month.add(version, changes_df)
        return changes_df


class CalendarRevision:
    """The patient-months affected by one ``version`` of the cleaned appointments.

    ``patients_df`` contains the ``patient_id`` of each known patient who may be affected, and an
    ``is_new`` flag for those whose appointments were previously orphaned.
    """

    def __init__(self, appointments: CalendarState, patients: DataFrame, version: int):
        self._appointments = appointments
        self._version = version
        changes_df = appointments.changes(version).selectExpr(
            *PATIENT_MONTH, "true AS has_change"
        )
        counts_df = appointments.by_month.matching(
            patients.select("patient_id"), version + 1
        )
        months_df = (
            union_all([counts_df, changes_df])
            .groupBy(PATIENT_MONTH)
            .agg(
                sum_or_zero("count").alias("visits"),
                count("has_change").alias("changes"),
            )
            .join(patients, "patient_id")
        )
        # The window runs over one row per calendar month, however many visits a patient has.
        patient_window = Window.partitionBy("patient_id").orderBy("appointment_month")
        is_changed = expr("changes > 0 OR is_new")
        is_stale = is_changed | lag(is_changed, 1, False).over(patient_window)
        is_needed = is_stale | lead(is_changed, 1, False).over(patient_window)
        self._months = stage(
            months_df.withColumns({"is_stale": is_stale, "is_needed": is_needed})
        )

    def monthly_visits(self) -> DataFrame:
        """Return the ``visits`` count per patient and month, including non-stale months."""
        return self._months.select(*PATIENT_MONTH, "visits")

    def stale_months(self) -> DataFrame:
        """Return the patient-months whose stored visits or flags may be out of date."""
        return self._months.filter("is_stale").select(PATIENT_MONTH)

    def visits(self) -> DataFrame:
        """Return the current visits in stale months, each enriched with its previous visit."""
        required_months_df = self._months.filter("is_needed").select(
            *PATIENT_MONTH, "is_stale"
        )
        visits_df = self._appointments.matching(
            required_months_df, self._version + 1, carry=["is_stale"]
        )
        return (
            with_previous_visit(stage_for_skew_detection(visits_df))
            .filter("is_stale")
            .drop("is_stale")
        )
