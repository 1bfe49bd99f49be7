"""Queries for changing data: incremental loads, corrections, late-arriving rows and backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinicstar.concurrency import run_concurrently
from clinicstar.jobs.backfill import MonthlyAppointments
from clinicstar.jobs.corrections import CorrectedTreatments
from clinicstar.jobs.export import build_visit_details
from clinicstar.jobs.incremental import IncrementalStar
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.plans import history, lineage
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.star import Star
from clinicstar.queries import MID_2025, open_lake
from clinicstar.schema import PATIENTS, TREATMENTS
from clinicstar.sources.tables import (
    split_into_deliveries,
    read_feed,
    read_feeds,
    filter_by_arrival,
    replace_table,
)

# Cutoff dates between consecutive deliveries.
DELIVERY_CUTS = (date(2025, 1, 1), MID_2025)


def incremental_star_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cuts: Sequence[date] = DELIVERY_CUTS,
) -> DataFrame:
    """Incrementally merge each delivery into a persisted star schema and return its visits."""
    target = IncrementalStar(spark, open_lake(spark, output_root).layer("incremental"))
    for delivery in split_into_deliveries(read_feeds(spark, data_dir), cuts):
        target.merge(delivery)
    return cast_decimals_to_double(build_visit_details(target.read()))


def treatment_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cuts: Sequence[date] = DELIVERY_CUTS,
) -> DataFrame:
    """Upsert each delivery, keeping the latest valid row per treatment, and return the table."""
    target = CorrectedTreatments(
        spark, open_lake(spark, output_root).layer("corrections")
    )
    for delivery in split_into_deliveries(
        read_feeds(spark, data_dir, TREATMENTS), cuts
    ):
        target.upsert(delivery[TREATMENTS.name])
    return cast_decimals_to_double(target.read())


def patient_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the effective-dated versions of each patient's record."""
    versions = history.patient_versions(read_feed(spark, data_dir, PATIENTS))
    return replace_table(
        versions, open_lake(spark, output_root).silver("patient_history")
    )


def late_parent_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a late-arriving or missing parent, and the delay if the parent arrived."""
    return lineage.find_early_arriving_rows(read_feeds(spark, data_dir))


def month_completeness(
    spark: SparkSession, data_dir: str, grace_days: Sequence[int] = lineage.GRACE_DAYS
) -> DataFrame:
    """Compute the share of each month's visits received by ``grace_days`` after month end."""
    return lineage.month_completeness(read_feeds(spark, data_dir), grace_days)


def star_snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: date = MID_2025
) -> DataFrame:
    """Diff the current star schema against a snapshot built from rows received before ``as_of``."""
    feeds = read_feeds(spark, data_dir)
    snapshots = [
        Star(CleanFeeds(tables))
        for tables in (filter_by_arrival(feeds, before=as_of), feeds)
    ]
    return history.star_changes(
        *run_concurrently(spark, [star.tables for star in snapshots])
    )


def month_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = MID_2025,
    months: Sequence[str] = ("2025-05", "2025-06"),
) -> DataFrame:
    """Write the visits received before ``as_of``, then backfill ``months`` from the full feeds."""
    feeds = read_feeds(spark, data_dir)
    target = MonthlyAppointments(
        spark, open_lake(spark, output_root).silver("monthly_appointments")
    )
    target.store(filter_by_arrival(feeds, before=as_of))
    target.restate(feeds, months)
    return cast_decimals_to_double(target.read())
