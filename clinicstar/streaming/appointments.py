"""Trends and alerts over the appointment stream.

A late row with a lower ``row_seq`` supersedes an already counted row with the same ID, which a
streaming aggregation cannot retract. These jobs therefore merge each batch into the stored feed
and process the resulting insertions and retractions.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from clinicstar.functions.clock import (
    MICROS_PER_MINUTE,
    micros_between,
    minutes_between,
)
from clinicstar.jobs.calendars import PATIENT_MONTH, CalendarRevision, CalendarState
from clinicstar.jobs.deliveries import CleanedFeedStore
from clinicstar.operators.dedup import top_k_per_group
from clinicstar.plans.cleaning import valid_rows
from clinicstar.plans.star import VISIT_THRESHOLD, frequent_months
from clinicstar.schema import APPOINTMENTS, PATIENTS
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import Tables
from clinicstar.streaming.base import StreamJob

# An appointment received more than this long after its end time is counted as late.
LATENESS_THRESHOLD = timedelta(hours=24)


class _AppointmentJob(StreamJob):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._appointments = CleanedFeedStore(spark, root, APPOINTMENTS)

    def prepare(self, streams: Tables) -> DataFrame:
        return streams[APPOINTMENTS.name]

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.apply_changes(self._appointments.absorb(batch_df, version), version)

    @abstractmethod
    def apply_changes(self, changes_df: DataFrame, version: int) -> None:
        """Process the signed changes that a batch made to the cleaned appointments."""


class DailyAppointments(_AppointmentJob):
    """Aggregates appointment counts, total minutes and late-arriving records by visit date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "visit_day date, total_appointments bigint, micros decimal(38,0), late_count bigint"
        self._days = ChangeLog(spark, f"{root}/daily_totals", schema, ["visit_day"])

    def apply_changes(self, changes_df: DataFrame, version: int) -> None:
        start = col("start_time")
        end = col("end_time")
        sign = col("sign")
        deltas_df = changes_df.select(
            start.cast("date").alias("visit_day"),
            sign.alias("total_appointments"),
            (sign * micros_between(start, end)).alias("micros"),
            (sign * (col("received_at") > end + LATENESS_THRESHOLD).cast("int")).alias(
                "late_count"
            ),
        )
        existing_df = self._days.matching(deltas_df.select("visit_day"), before=version)
        sum_exprs = [F.sum(name).alias(name) for name in deltas_df.columns[1:]]
        updated_df = (
            existing_df.unionByName(deltas_df).groupBy("visit_day").agg(*sum_exprs)
        )
        self._days.revise(
            version, existing_df, updated_df.filter("total_appointments > 0")
        )

    def read(self) -> DataFrame:
        minutes = col("micros").cast("double") / MICROS_PER_MINUTE
        return self._days.read().select(
            "visit_day",
            "total_appointments",
            minutes.alias("total_minutes"),
            "late_count",
        )


class _AlertJob(_AppointmentJob):
    """Maintains a table of visit alerts for a static set of patients."""

    alert_schema: str
    alert_keys: list[str]

    def __init__(self, spark: SparkSession, root: str, raw_patients_df: DataFrame):
        super().__init__(spark, root)
        self._patients = stage(
            valid_rows(raw_patients_df, PATIENTS).select("patient_id").distinct()
        )
        self._alerts = ChangeLog(
            spark, f"{root}/alerts", self.alert_schema, self.alert_keys
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def raised_and_withdrawn(self, batch_id: int) -> DataFrame:
        """Return the alerts a batch raised (``sign`` 1) and retracted (-1), for notifications."""
        return self._alerts.changes(batch_id)


class FrequentVisitorAlerts(_AlertJob):
    """Flags patient-months above the visit threshold and records when it was first exceeded."""

    alert_keys = PATIENT_MONTH
    alert_schema = (
        "patient_id bigint, appointment_month string, monthly_visits bigint,"
        " reached_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_patients_df: DataFrame,
        threshold: int = VISIT_THRESHOLD,
    ):
        super().__init__(spark, root, raw_patients_df)
        self.threshold = threshold

    def apply_changes(self, changes_df: DataFrame, version: int) -> None:
        affected_keys_df = stage(
            changes_df.select(PATIENT_MONTH)
            .distinct()
            .join(self._patients, "patient_id")
        )
        appointments_df = self._appointments.matching(
            affected_keys_df, before=version + 1
        )
        visits_df = stage(appointments_df.select(*PATIENT_MONTH, "start_time"))
        earliest_df = top_k_per_group(
            visits_df, PATIENT_MONTH, ["start_time"], self.threshold + 1, "place"
        )
        triggering_visits_df = earliest_df.filter(col("place") > self.threshold)
        reached_at_df = triggering_visits_df.selectExpr(
            *PATIENT_MONTH, "start_time AS reached_at"
        )
        alerts_df = frequent_months(visits_df, self.threshold).join(
            reached_at_df, PATIENT_MONTH
        )
        self._alerts.revise(
            version, self._alerts.matching(affected_keys_df, before=version), alerts_df
        )


class OverlapAlerts(_AlertJob):
    """Flags visits that start before the patient's previous one ends, with the overlap duration."""

    alert_keys = ["appointment_id"]
    alert_schema = (
        "appointment_id bigint, patient_id bigint, previous_appointment_id bigint,"
        " overlap_minutes double, appointment_month string"
    )

    def __init__(self, spark: SparkSession, root: str, raw_patients_df: DataFrame):
        super().__init__(spark, root, raw_patients_df)
        self._appointments = CalendarState(spark, root)

    def apply_changes(self, changes_df: DataFrame, version: int) -> None:
        affected_keys_df = (
            changes_df.select("patient_id")
            .distinct()
            .join(self._patients, "patient_id")
        )
        existing_patients_df = stage(affected_keys_df).withColumn("is_new", lit(False))
        revision = CalendarRevision(self._appointments, existing_patients_df, version)
        overlap_minutes = minutes_between(
            col("start_time"), least("end_time", "previous_end_time")
        )
        alerts_df = (
            revision.visits()
            .filter("has_overlap")
            .withColumn("overlap_minutes", overlap_minutes)
        )
        existing_alerts_df = self._alerts.matching(
            revision.stale_months(), before=version
        )
        self._alerts.revise(version, existing_alerts_df, alerts_df)

    def read(self) -> DataFrame:
        return super().read().drop("appointment_month")

    def raised_and_withdrawn(self, batch_id: int) -> DataFrame:
        return super().raised_and_withdrawn(batch_id).drop("appointment_month")
