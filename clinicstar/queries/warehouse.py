"""Jobs that persist the star schema and return results read back from storage."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinicstar.jobs.export import export_treatment_details
from clinicstar.jobs.refresh import refresh, write_silver
from clinicstar.jobs.reporting import run_reports
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.plans.checks import patient_control_totals, summarise_tables
from clinicstar.plans.star import Star
from clinicstar.queries import MID_2025, clean_feeds, open_lake
from clinicstar.schema import DIM_APPOINTMENT, FEEDS, STAR_TABLES
from clinicstar.sources.audit import AuditLog
from clinicstar.sources.gold import AUDIT_TABLE, Warehouse
from clinicstar.sources.scratch import scratch_scope
from clinicstar.sources.silver import Silver
from clinicstar.sources.tables import read_feeds, filter_by_arrival


def silver_publish(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the star schema as CSV with headers and read back per-patient control totals."""
    silver = Silver(spark, open_lake(spark, output_root), "csv")
    with scratch_scope():
        write_silver(
            Star(clean_feeds(spark, data_dir, staged=FEEDS)), silver, run_id=uuid4().hex
        )
    return cast_decimals_to_double(patient_control_totals(silver.read_star()))


def _refreshed_warehouse(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> Warehouse:
    warehouse = Warehouse.named_after(spark, open_lake(spark, output_root))
    refresh(read_feeds(spark, data_dir), warehouse.lake, warehouse=warehouse)
    return warehouse


def gold_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh Silver and Gold from the feeds, and return the Gold appointment dimension."""
    gold_tables = _refreshed_warehouse(spark, data_dir, output_root).read_star()
    return cast_decimals_to_double(gold_tables[DIM_APPOINTMENT.name])


def gold_report_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh Gold, write all standard reports and checks, and return a summary row for each."""
    warehouse = _refreshed_warehouse(spark, data_dir, output_root)
    return run_reports(warehouse.read_star(), warehouse.lake)


def treatment_detail_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the star schema as a denormalised treatment table, partitioned by month."""
    export_dir = open_lake(spark, output_root).report("treatment_details")
    with scratch_scope():
        star = Star(clean_feeds(spark, data_dir, staged=FEEDS))
        return cast_decimals_to_double(export_treatment_details(star, export_dir))


def audit_log_append(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = MID_2025,
) -> DataFrame:
    """Refresh from rows received before ``as_of``, then from all rows; return the audit table."""
    lake = open_lake(spark, output_root)
    feeds = read_feeds(spark, data_dir)
    refresh(filter_by_arrival(feeds, before=as_of), lake)
    refresh(feeds, lake)
    return AuditLog(spark, lake.audit_log).read().drop("run_id")


def etl_restart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = MID_2025,
    tables_before_stop: int = 2,
) -> DataFrame:
    """Simulate an interrupted refresh, restart it and return counts for the stored tables.

    The interrupted run partially overwrites the tables written by a complete run as of ``as_of``.
    """
    lake = open_lake(spark, output_root)
    run_id = uuid4().hex
    silver = Silver(spark, lake)
    refresh(filter_by_arrival(read_feeds(spark, data_dir), before=as_of), lake)
    with scratch_scope():
        interrupted_star = Star(clean_feeds(spark, data_dir, staged=FEEDS))
        write_silver(interrupted_star, silver, run_id, STAR_TABLES[:tables_before_stop])
    refresh(read_feeds(spark, data_dir), lake, run_id=run_id)
    return summarise_tables(
        {**silver.read_star(), AUDIT_TABLE: AuditLog(spark, lake.audit_log).read()}
    )
