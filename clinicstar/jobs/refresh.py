"""Run a full refresh of the star schema and write the run's reports and audit record."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.frames import union_all
from clinicstar.plans.cleaning import require_columns
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.metrics import BUSINESS_METRICS, business_metrics, run_counters
from clinicstar.plans.star import VISIT_THRESHOLD, Star
from clinicstar.schema import PATIENTS, RUN_COUNTERS, STAR_TABLES, TREATMENTS, Table
from clinicstar.sources.audit import AuditLog
from clinicstar.sources.csv_tables import read_csv, write_csv
from clinicstar.sources.gold import Warehouse
from clinicstar.sources.lake import Lake
from clinicstar.sources.run_log import RunLog
from clinicstar.sources.scratch import scratch_scope
from clinicstar.sources.silver import Silver, SilverFormat
from clinicstar.sources.tables import Tables, literal_rows

COUNTERS_REPORT = "run_counters"
BUSINESS_REPORT = "business_metrics"
RUN_LOG = "run_log"

# Tables are written as soon as their feeds are clean, so the Silver stage includes the cleaning.
_ROW_METRIC_BY_STAGE = {
    "extract": "rows_extracted",
    "clean": "rows_transformed",
    "silver": "rows_loaded",
    "gold": "rows_loaded",
}

log = logging.getLogger(__name__)


def write_silver(
    star: Star, silver: Silver, run_id: str, tables: Sequence[Table] = STAR_TABLES
) -> None:
    """Write ``tables`` to Silver, skipping any that this run has already written."""

    def write_table(table: Table) -> None:
        if silver.is_written(table, run_id):
            log.info("run %s already wrote %s", run_id, table.name)
        else:
            silver.write(table, star.table(table), run_id)
            log.info("run %s wrote %s", run_id, table.name)

    run_concurrently(silver.spark, [partial(write_table, table) for table in tables])


def refresh(
    feeds: Tables,
    lake: Lake,
    *,
    visit_threshold: int = VISIT_THRESHOLD,
    silver_format: SilverFormat = "parquet",
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
    alongside: Sequence[Callable[[CleanFeeds], object]] = (),
    count_raw_rows: Callable[[], int | None] = lambda: None,
    run_log: RunLog | None = None,
) -> None:
    """Overwrite Silver and the run reports, load Gold if a warehouse is given, and audit the run.

    Reports are written after Silver and the audit record last, so a run that fails before Silver
    is complete publishes no metrics. Failed runs are safe to retry. Reusing a ``run_id`` skips the
    tables already written and requires the input to be unchanged.

    ``alongside`` lists extra steps to run concurrently on the same cleaned feeds.
    ``count_raw_rows`` can supply the raw row count so that the run does not have to compute it.
    """
    require_columns(feeds)
    spark = feeds[PATIENTS.name].sparkSession
    run_id, run_log = run_id or uuid4().hex, run_log or RunLog()
    silver = Silver(spark, lake, silver_format)
    star = Star(CleanFeeds(feeds), visit_threshold)

    def clean_and_compute_metrics() -> Row:
        with run_log.stage("clean"):
            star.feeds.accounted(TREATMENTS)
        return business_metrics(star).first()

    with scratch_scope(), run_log.stage("silver"):
        counters, metrics, *_ = run_concurrently(
            spark,
            [
                lambda: run_counters(star.feeds, count_raw_rows()).first(),
                clean_and_compute_metrics,
                lambda: write_silver(star, silver, run_id),
                *(partial(step, star.feeds) for step in alongside),
            ],
        )
    counters_df, metrics_df = (
        literal_rows(spark, [row.asDict()]) for row in (counters, metrics)
    )

    def load_gold_and_write_run_log() -> None:
        if warehouse:
            with run_log.stage("gold"):
                warehouse.load(silver.read_star())
        row_counts = {
            stage: counters[counter] for stage, counter in _ROW_METRIC_BY_STAGE.items()
        }
        run_log.append_to(spark, lake.report(RUN_LOG), run_id, row_counts)

    reports = {COUNTERS_REPORT: counters_df, BUSINESS_REPORT: metrics_df}
    write_steps = [
        partial(write_csv, df, lake.report(name)) for name, df in reports.items()
    ]
    run_concurrently(spark, [*write_steps, load_gold_and_write_run_log])
    AuditLog(spark, lake.audit_log).append(counters_df, run_id)
    if warehouse:
        warehouse.refresh_audit_table()
    log.info("run %s is complete: %s", run_id, counters.asDict())


def last_run_figures(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the counters and business metrics of the last refresh as a single row."""

    def read_report(name: str, columns: Sequence[str], data_type: str) -> DataFrame:
        schema = ", ".join(f"{column} {data_type}" for column in columns)
        return read_csv(spark, lake.report(name), schema)

    counters_df = read_report(COUNTERS_REPORT, RUN_COUNTERS, "bigint")
    combined_df = union_all(
        [counters_df, read_report(BUSINESS_REPORT, BUSINESS_METRICS, "double")]
    )
    return combined_df.coalesce(1).agg(
        *(F.max(name).alias(name) for name in combined_df.columns)
    )
