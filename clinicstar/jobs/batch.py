"""Main batch job: build the star schema, reports and an audit record from source CSV files."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clinicstar.jobs.diagnostics import (
    LINEAGE_COLUMNS,
    write_diagnostics,
    write_input_profile,
)
from clinicstar.jobs.refresh import last_run_figures, refresh
from clinicstar.plans.cleaning import MissingColumnsError
from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS
from clinicstar.sources.bronze import land, read_bronze
from clinicstar.sources.csv_files import CsvFiles, join_quoted_lines
from clinicstar.sources.lake import Lake
from clinicstar.sources.run_log import RunLog
from clinicstar.sources.scratch import scratch_scope


def run_batch(
    spark: SparkSession,
    patients: str,
    appointments: str,
    treatments: str,
    output_root: str,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    **options: Any,
) -> DataFrame:
    """Ingest the three feeds into Bronze, refresh the star schema and return the run metrics.

    Each feed is a CSV file or a directory of them. Only those files are processed, regardless of
    what else is in Bronze. If all files of a feed lack a required column, the input profile is
    still written before raising ``MissingColumnsError`` with the missing column names. See
    ``refresh_from_lines`` for ``options``.
    """
    lake = Lake(output_root, bronze_root, silver_root)
    run_log = RunLog()
    input_paths = {
        PATIENTS.name: patients,
        APPOINTMENTS.name: appointments,
        TREATMENTS.name: treatments,
    }
    with scratch_scope():
        with run_log.stage("bronze"):
            lines_df = read_bronze(
                spark, lake.bronze, land(spark, input_paths, lake.bronze)
            )
        return refresh_from_lines(lines_df, lake, run_log=run_log, **options)


def replay(
    spark: SparkSession,
    output_root: str,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    **options: Any,
) -> DataFrame:
    """Refresh the star schema from all files in Bronze and return the run metrics."""
    lake = Lake(output_root, bronze_root, silver_root)
    with scratch_scope():
        return refresh_from_lines(read_bronze(spark, lake.bronze), lake, **options)


def refresh_from_lines(
    lines_df: DataFrame,
    lake: Lake,
    *,
    multiline: bool = False,
    diagnostics: bool = False,
    run_log: RunLog | None = None,
    **options: Any,
) -> DataFrame:
    """Parse numbered lines as CSV, profile the feeds and refresh the star schema from them.

    ``multiline`` allows line breaks inside quoted fields. ``diagnostics`` also reports every
    excluded line and row with its source file and reason. ``options`` are passed to ``refresh``.
    """
    run_log = run_log or RunLog()
    with run_log.stage("extract"):
        files = CsvFiles(join_quoted_lines(lines_df) if multiline else lines_df)
        raw_feeds = files.feeds(*LINEAGE_COLUMNS) if diagnostics else files.feeds()

    def profile_and_count_rows() -> int:
        return sum(
            row.row_count for row in write_input_profile(raw_feeds, lake).collect()
        )

    report_writers = (
        [lambda feeds: write_diagnostics(files, feeds, lake)] if diagnostics else []
    )
    try:
        refresh(
            raw_feeds,
            lake,
            alongside=report_writers,
            count_raw_rows=profile_and_count_rows,
            run_log=run_log,
            **options,
        )
    except MissingColumnsError:
        write_input_profile(raw_feeds, lake)
        raise
    return last_run_figures(lines_df.sparkSession, lake)
