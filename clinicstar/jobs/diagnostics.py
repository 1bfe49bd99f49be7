"""Write data quality reports and quarantine tables for upstream data providers."""

from functools import partial

from pyspark.sql import DataFrame

from clinicstar.concurrency import run_concurrently
from clinicstar.plans.lineage import filter_excluded_rows, row_dispositions
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.profiling import input_profile, invalid_dates
from clinicstar.sources.csv_files import CsvFiles
from clinicstar.sources.csv_tables import write_summary
from clinicstar.sources.lake import Lake
from clinicstar.sources.tables import Tables, replace_table

PROFILE_REPORT = "input_profile"
HEADERS_REPORT = "file_headers"
INVALID_DATES_REPORT = "invalid_dates"
BAD_LINES = "bad_lines"
EXCLUDED_ROWS = "feed_rows"

# Columns that trace a row back to its source file and line.
LINEAGE_COLUMNS = ("file_name", "line_no")


def write_input_profile(raw_feeds: Tables, lake: Lake) -> DataFrame:
    """Write and return each feed's size, missing columns, missing values and exact duplicates."""
    return write_summary(input_profile(raw_feeds), lake.report(PROFILE_REPORT))


def write_diagnostics(files: CsvFiles, feeds: CleanFeeds, lake: Lake) -> None:
    """Report invalid headers, malformed lines, invalid dates and rows excluded from the star schema.

    ``feeds`` must have been read from ``files`` with ``LINEAGE_COLUMNS``.
    """
    reports_by_path = {
        lake.report(HEADERS_REPORT): files.header_report(),
        lake.report(INVALID_DATES_REPORT): invalid_dates(feeds.raw, *LINEAGE_COLUMNS),
        lake.quarantine(BAD_LINES): files.bad_lines(),
        lake.quarantine(EXCLUDED_ROWS): filter_excluded_rows(
            row_dispositions(feeds, *LINEAGE_COLUMNS)
        ),
    }
    write_steps = [
        partial(replace_table, df, path) for path, df in reports_by_path.items()
    ]
    run_concurrently(files.headers.sparkSession, write_steps)
