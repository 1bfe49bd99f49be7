"""Data quality and row-level lineage reports for the feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clinicstar.jobs import staged_load
from clinicstar.jobs.diagnostics import (
    BAD_LINES,
    INVALID_DATES_REPORT,
    EXCLUDED_ROWS,
    write_input_profile,
)
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.plans import checks, estimates, lineage, plausibility, profiling
from clinicstar.plans.cleaning import parse, standardise
from clinicstar.plans.linking import Disposition, filter_by_disposition
from clinicstar.queries import clean_feeds, open_lake
from clinicstar.schema import APPOINTMENTS, FEEDS, PATIENTS, TREATMENTS, Table
from clinicstar.sources.csv_files import CsvFiles
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import (
    Tables,
    read_feed,
    read_feeds,
    read_table,
    replace_table,
)


def _read_parsed_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    return parse(read_feed(spark, data_dir, feed), feed)


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each file in the ``feed_lines`` table against its feed's columns."""
    return CsvFiles(read_table(spark, data_dir, "feed_lines")).header_report()


def bad_line_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine lines in ``feed_lines`` with the wrong field count for the sender to review."""
    bad_lines = CsvFiles(read_table(spark, data_dir, "feed_lines")).bad_lines()
    return replace_table(bad_lines, open_lake(spark, output_root).quarantine(BAD_LINES))


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise record dispositions per file in ``feed_lines`` as quality feedback for senders."""
    return lineage.file_scorecard(CsvFiles(read_table(spark, data_dir, "feed_lines")))


def _converted_stage_lines(spark: SparkSession, data_dir: str) -> Tables:
    lines = read_table(spark, data_dir, "stage_lines")
    return staged_load.parse_staged_lines(lines.withColumnRenamed("gold_table", "feed"))


def staged_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the Gold load and return the rejected ``stage_lines`` rows with their reasons."""
    return staged_load.get_rejected_rows(_converted_stage_lines(spark, data_dir))


def staged_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys and orphan rows that loading ``stage_lines`` would add to Gold."""
    accepted = staged_load.get_accepted_rows(_converted_stage_lines(spark, data_dir))
    return checks.constraint_violations(accepted)


def extract_quality_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return each feed's size, missing columns, missing values and exact duplicates."""
    return write_input_profile(
        read_feeds(spark, data_dir), open_lake(spark, output_root)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, unparseable and distinct values of every feed column."""
    return profiling.column_profile(read_feeds(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find placeholder ids that make up at least ``share`` of a feed and would skew the reports."""
    return estimates.find_heavy_hitters(read_feeds(spark, data_dir), share)


def invalid_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected during cleaning by feed and reason."""
    return profiling.invalid_records(read_feeds(spark, data_dir))


def invalid_date_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return all unparseable birth dates and appointment times."""
    invalid_dates = profiling.invalid_dates(
        read_feeds(spark, data_dir, PATIENTS, APPOINTMENTS)
    )
    return replace_table(
        invalid_dates, open_lake(spark, output_root).report(INVALID_DATES_REPORT)
    )


def dates_by_layout(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[str] = profiling.BIRTH_DATE_LAYOUTS,
) -> DataFrame:
    """Parse raw birth dates with the first matching format in ``layouts``; flag ambiguous ones."""
    birth_dates = read_feed(spark, data_dir, PATIENTS).select("row_seq", "dob")
    return profiling.recover_dates(birth_dates, "dob", layouts)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained row, dropped rows and conflict count for each duplicate id."""
    return lineage.summarise_duplicate_ids(read_feeds(spark, data_dir))


def orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned appointments with no matching cleaned patient."""
    orphans = filter_by_disposition(
        clean_feeds(spark, data_dir).appointments, Disposition.ORPHAN
    )
    return orphans.select(*APPOINTMENTS.columns, "visit_duration_minutes")


def orphan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned treatments whose appointment is missing or is itself an orphan."""
    treatments = clean_feeds(spark, data_dir).treatments
    orphans = filter_by_disposition(
        treatments, Disposition.ORPHAN, Disposition.CASCADED
    )
    return cast_decimals_to_double(
        orphans.selectExpr(*TREATMENTS.columns, "fate AS cause")
    )


def row_disposition(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return every raw row's disposition and quarantine excluded rows with their raw fields."""
    dispositions = stage(
        lineage.row_dispositions(clean_feeds(spark, data_dir, staged=[APPOINTMENTS]))
    )
    replace_table(
        lineage.filter_excluded_rows(dispositions),
        open_lake(spark, output_root).quarantine(EXCLUDED_ROWS),
    )
    return dispositions.drop("reason", "raw_fields")


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the cost billed in each month's deliveries by disposition."""
    return cast_decimals_to_double(
        lineage.cost_reconciliation(read_feeds(spark, data_dir))
    )


def implausible_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits before birth, at an impossible age, or shorter than one of their treatments."""
    return plausibility.implausible_visits(clean_feeds(spark, data_dir))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double billing: identical charges on one visit with different treatment ids."""
    return cast_decimals_to_double(
        plausibility.repeated_charges(clean_feeds(spark, data_dir).star_treatments)
    )


def dq_orphan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw treatment rows with no matching appointment."""
    return checks.orphan_treatment_count(
        _read_parsed_feed(spark, data_dir, TREATMENTS),
        _read_parsed_feed(spark, data_dir, APPOINTMENTS),
    )


def dq_duplicate_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate appointment ids in the raw feed."""
    return checks.duplicate_appointments(
        _read_parsed_feed(spark, data_dir, APPOINTMENTS)
    )


def dq_invalid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw appointment rows with a zero, negative or null duration."""
    appointments = standardise(
        _read_parsed_feed(spark, data_dir, APPOINTMENTS), APPOINTMENTS
    )
    return checks.invalid_duration_count(appointments)


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse constraint violations that loading uncleaned feeds would cause."""
    parsed = {feed.name: _read_parsed_feed(spark, data_dir, feed) for feed in FEEDS}
    return checks.feed_constraint_violations(parsed)
