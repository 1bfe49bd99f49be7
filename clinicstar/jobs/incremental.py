"""Incrementally update a stored star schema by merging batches into it.

After each merge, the tables match a full refresh of all ingested rows, except for load timestamps.
A merge reads the stored rows in the affected ID ranges and months, and writes only the changes.
Global aggregates (the doctor dimension and the cost percentile) are derived from stored counts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clinicstar.concurrency import locked_cached_property, run_concurrently
from clinicstar.functions.clock import utc_now
from clinicstar.jobs.calendars import CalendarRevision, CalendarState
from clinicstar.jobs.deliveries import DeliveryCounter, CleanedFeedStore
from clinicstar.operators.dedup import keep_last
from clinicstar.operators.frames import union_all
from clinicstar.operators.percentiles import exact_percentile
from clinicstar.operators.sifting import split_by_bitmap_filter
from clinicstar.operators.skew import lookup
from clinicstar.plans import star
from clinicstar.plans.linking import LinkedRows
from clinicstar.plans.totals import (
    ADDITIVE_TOTALS,
    sum_contributions,
    compute_total_deltas,
)
from clinicstar.schema import (
    AMOUNT,
    APPOINTMENTS,
    DIM_APPOINTMENT,
    FACT_TREATMENT,
    PATIENTS,
    STAR_TABLES,
    TREATMENTS,
    Table,
)
from clinicstar.sources.changelog import ChangeLog, IncrementalCounts
from clinicstar.sources.scratch import COMPACT_CODEC, stage
from clinicstar.sources.tables import Tables


def _open_change_log(spark: SparkSession, root: str, table: Table) -> ChangeLog:
    # Cluster outliers into their own Parquet pages so page statistics can prune the scan for
    # costs that cross a new threshold.
    sort_columns = (
        ["is_high_cost_outlier", table.key] if table == FACT_TREATMENT else [table.key]
    )
    return ChangeLog(
        spark,
        f"{root}/{table.name}",
        table.exact_schema,
        [table.key],
        sort_by=sort_columns,
    )


class IncrementalStar:
    """An incrementally updated star schema under ``root``.

    The cleaned feeds are stored alongside it and retain orphan records until their parents arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        visit_threshold: int = star.VISIT_THRESHOLD,
    ):
        self.spark = spark
        self.visit_threshold = visit_threshold
        self.feeds = {
            PATIENTS.name: CleanedFeedStore(spark, root, PATIENTS),
            APPOINTMENTS.name: CalendarState(spark, root),
            TREATMENTS.name: CleanedFeedStore(spark, root, TREATMENTS),
        }
        self.tables = {
            table.name: _open_change_log(spark, root, table) for table in STAR_TABLES
        }
        self.by_doctor = IncrementalCounts(
            spark, f"{root}/visits_by_doctor", "doctor_id bigint"
        )
        self.by_cost = IncrementalCounts(
            spark, f"{root}/treatments_by_cost", f"cost {AMOUNT}"
        )
        self._deliveries = DeliveryCounter(spark, f"{root}/deliveries")

    def merge(self, batch: Tables) -> None:
        """Merge a batch of raw rows from the three feeds, updating all four tables atomically."""
        with self._deliveries.next_version() as version:
            changes = self._absorb(batch, version)
            if version == 0:
                # The initial load is usually the full history and has no existing rows to update.
                initial_star = star.Star(LinkedRows.of(changes), self.visit_threshold)
                steps = [
                    partial(self._fill, initial_star, table) for table in STAR_TABLES
                ]
            else:
                merge = _StarMerge(self, changes, version)
                steps = [merge.revise_patients, merge.revise_visits, merge.revise_facts]
            run_concurrently(self.spark, steps)

    def _fill(self, initial_star: star.Star, table: Table) -> None:
        change_log = self.tables[table.name]
        change_log.overwrite_keys(0, initial_star.table(table))
        if counts := {
            DIM_APPOINTMENT: self.by_doctor,
            FACT_TREATMENT: self.by_cost,
        }.get(table):
            counts.add(0, change_log.changes(0))

    def _absorb(self, batch: Tables, version: int) -> dict[str, DataFrame]:
        steps = [
            partial(feed.absorb, batch[name], version)
            for name, feed in self.feeds.items()
        ]
        return dict(zip(self.feeds, run_concurrently(self.spark, steps), strict=True))

    def read(self) -> dict[str, DataFrame]:
        """Return the four tables as of the last committed merge."""
        committed_count = self._deliveries.completed()
        return {
            name: table.read(before=committed_count)
            for name, table in self.tables.items()
        }


class _StarMerge:
    """Propagates signed ``changes`` from the cleaned feeds to the star schema tables."""

    def __init__(self, target: IncrementalStar, changes: Tables, version: int):
        self.feeds = target.feeds
        self.tables = target.tables
        self.by_doctor = target.by_doctor
        self.by_cost = target.by_cost
        self.visit_threshold = target.visit_threshold
        self.changes = changes
        self.version = version

    def _cleaned_now(self, feed_name: str, keys_df: DataFrame) -> DataFrame:
        return self.feeds[feed_name].matching(keys_df, before=self.version + 1)

    def _stored(self, table: str, keys_df: DataFrame) -> DataFrame:
        return self.tables[table].matching(keys_df, before=self.version)

    @locked_cached_property
    def patients(self) -> DataFrame:
        """Known patients whose record or appointments changed."""
        affected_id_dfs = (
            self.changes[feed].select("patient_id")
            for feed in ("patients", "appointments")
        )
        return stage(self._cleaned_now("patients", union_all(affected_id_dfs)))

    @locked_cached_property
    def calendars(self) -> CalendarRevision:
        net_changes_df = (
            self.changes["patients"]
            .groupBy("patient_id")
            .agg(F.sum("sign").alias("gain"))
        )
        affected_df = self.patients.join(net_changes_df, "patient_id", "left")
        flagged_df = affected_df.selectExpr("patient_id", "gain <=> 1 AS is_new")
        return CalendarRevision(self.feeds["appointments"], flagged_df, self.version)

    @locked_cached_property
    def old_visits(self) -> DataFrame:
        """Stored visits that are in stale months or whose treatments changed."""
        affected_ids_df = self.changes["treatments"].select("appointment_id")
        visits_by_staleness = {
            True: self._stored("dim_appointment", self.calendars.stale_months()),
            False: self._stored("dim_appointment", affected_ids_df),
        }
        flagged_dfs = (
            df.withColumn("is_stale", lit(is_stale))
            for is_stale, df in visits_by_staleness.items()
        )
        return stage(keep_last(union_all(flagged_dfs), ["appointment_id"], "is_stale"))

    @locked_cached_property
    def new_visits(self) -> DataFrame:
        """Replacement rows for ``old_visits``, before treatment totals are added."""
        columns = [
            name
            for name in DIM_APPOINTMENT.columns
            if name not in star.TREATMENT_TOTALS
        ]
        rebuilt_df = stage(self.calendars.visits().select(columns), COMPACT_CODEC)
        return rebuilt_df.union(self.old_visits.filter("NOT is_stale").select(columns))

    def _visit_moves(self) -> DataFrame:
        """Classify each affected visit as inserted (``move`` 1), deleted (-1) or retained (0)."""
        old_ids_df = self.old_visits.selectExpr("appointment_id", "-1 AS move")
        signed_ids_df = old_ids_df.union(
            self.new_visits.selectExpr("appointment_id", "1")
        )
        return stage(
            signed_ids_df.groupBy("appointment_id").agg(F.sum("move").alias("move"))
        )

    @locked_cached_property
    def fact_changes(self) -> DataFrame:
        """Signed fact changes caused by inserted or deleted visits and by changed treatments."""
        visit_changes_df = self._visit_moves()
        treatment_changes_df = self.changes["treatments"]
        deleted_visits_df, retained_visits_df, inserted_visits_df = (
            visit_changes_df.filter(f"move = {delta}").drop("move")
            for delta in (-1, 0, 1)
        )
        candidates_df, _ = split_by_bitmap_filter(
            treatment_changes_df.filter("sign = 1"), retained_visits_df
        )
        added_dfs = [
            self._cleaned_now("treatments", inserted_visits_df),
            lookup(candidates_df, retained_visits_df, ["appointment_id"]),
        ]
        superseded_ids_df = treatment_changes_df.filter("sign = -1").select(
            "treatment_id"
        )
        retracted_df = union_all(
            self._stored("fact_treatment", ids_df)
            for ids_df in (deleted_visits_df, superseded_ids_df)
        )
        signed_dfs = [
            retracted_df.distinct().withColumn("sign", lit(-1)),
            *(df.selectExpr(*TREATMENTS.columns, "1 AS sign") for df in added_dfs),
        ]
        return stage(union_all(signed_dfs), COMPACT_CODEC)

    def revise_patients(self) -> None:
        frequent_months_df = self.calendars.monthly_visits().filter(
            col("visits") > self.visit_threshold
        )
        old_df = self._stored("dim_patient", self.patients.select("patient_id"))
        new_df = star.dim_patient(self.patients, frequent_months_df)
        self.tables["dim_patient"].revise(self.version, old_df, new_df)

    def revise_visits(self) -> None:
        visit_log = self.tables["dim_appointment"]
        doctor_log = self.tables["dim_doctor"]
        old_totals_df = self.old_visits.select("appointment_id", *ADDITIVE_TOTALS)
        totals_df = sum_contributions(
            old_totals_df.unionByName(compute_total_deltas(self.fact_changes))
        )
        new_df = self.new_visits.join(totals_df, "appointment_id", "left")
        visit_log.revise(
            self.version, self.old_visits, new_df.fillna(0, star.TREATMENT_TOTALS)
        )
        self.by_doctor.add(self.version, visit_log.changes(self.version))
        affected_doctors_df = self.by_doctor.changes(self.version).select("doctor_id")
        active_doctors_df = star.dim_doctor(
            self.by_doctor.matching(affected_doctors_df, before=self.version + 1)
        )
        doctor_log.revise(
            self.version,
            self._stored("dim_doctor", affected_doctors_df),
            active_doctors_df,
        )

    def revise_facts(self) -> None:
        fact_log = self.tables["fact_treatment"]
        changes_df = self.fact_changes
        self.by_cost.add(self.version, changes_df)
        cost_counts_df = stage(self.by_cost.read(before=self.version + 1))
        threshold = exact_percentile(
            cost_counts_df, "cost", star.HIGH_COST_PERCENTILE, weight="count"
        )
        was_outlier = col("is_high_cost_outlier")
        is_outlier = star.is_high_cost(threshold)
        stale_flags_df = fact_log.read(
            self.version, (was_outlier & ~is_outlier) | (~was_outlier & is_outlier)
        )
        flag_updates_df = stale_flags_df.join(
            changes_df.filter("sign = -1"), "treatment_id", "anti"
        )
        old_df, new_df = (
            union_all([changes_df.filter(col("sign") == sign), flag_updates_df])
            for sign in (-1, 1)
        )
        new_df = star.fact_treatment(new_df, threshold, utc_now()).withColumn(
            "sign", lit(1)
        )
        fact_log.append(
            self.version, new_df.unionByName(old_df.withColumn("sign", lit(-1)))
        )
