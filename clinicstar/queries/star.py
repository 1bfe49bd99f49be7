"""Queries for the cleaned feeds, the four star schema tables and run metrics."""

from pyspark.sql import DataFrame, SparkSession

from clinicstar.jobs.refresh import BUSINESS_REPORT, COUNTERS_REPORT
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.operators.sizing import stage_for_skew_detection
from clinicstar.plans import metrics, star
from clinicstar.plans.cleaning import clean, parse, standardise
from clinicstar.plans.star import VISIT_THRESHOLD, Star
from clinicstar.queries import clean_feeds, open_lake
from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS
from clinicstar.sources.csv_tables import write_summary
from clinicstar.sources.tables import read_feed


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row per patient, with name and gender standardised."""
    return clean(read_feed(spark, data_dir, PATIENTS), PATIENTS).select(
        PATIENTS.columns
    )


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row per appointment, with its duration in minutes."""
    cleaned_df = clean(read_feed(spark, data_dir, APPOINTMENTS), APPOINTMENTS)
    return cleaned_df.select(*APPOINTMENTS.columns, "visit_duration_minutes")


def clean_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row per treatment."""
    cleaned_df = clean(read_feed(spark, data_dir, TREATMENTS), TREATMENTS)
    return cast_decimals_to_double(cleaned_df.select(TREATMENTS.columns))


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed duration of every raw appointment row, before any filtering."""
    parsed_df = parse(read_feed(spark, data_dir, APPOINTMENTS), APPOINTMENTS)
    return standardise(parsed_df, APPOINTMENTS).select(
        "row_seq", "appointment_id", "start_time", "end_time", "visit_duration_minutes"
    )


def treatment_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed treatment totals per appointment, including invalid and duplicate rows."""
    billed_df = parse(read_feed(spark, data_dir, TREATMENTS), TREATMENTS)
    return cast_decimals_to_double(star.treatment_totals(billed_df))


def dim_patient(
    spark: SparkSession, data_dir: str, visit_threshold: int = VISIT_THRESHOLD
) -> DataFrame:
    """Build the patient dimension, with the frequent-visitor flag and cohort month."""
    feeds = clean_feeds(spark, data_dir)
    frequent_months_df = star.frequent_months(
        feeds.unlinked(APPOINTMENTS), visit_threshold
    )
    return star.dim_patient(feeds.patients, frequent_months_df)


def dim_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the doctor dimension from the appointments loaded into the star schema."""
    return star.dim_doctor(clean_feeds(spark, data_dir).visits)


def dim_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the appointment dimension, with treatment totals, month and overlap flag."""
    feeds = clean_feeds(spark, data_dir)
    visits_df = stage_for_skew_detection(feeds.visits)
    return cast_decimals_to_double(
        star.dim_appointment(visits_df, feeds.unlinked(TREATMENTS))
    )


def fact_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the treatment fact table, with the high-cost flag and load timestamp."""
    return cast_decimals_to_double(
        Star(clean_feeds(spark, data_dir, staged=[TREATMENTS])).fact_treatment
    )


def business_metrics(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return mean cost, median visit duration, duration spread and cost threshold."""
    feeds = clean_feeds(spark, data_dir, staged=[APPOINTMENTS, TREATMENTS])
    metrics_df = metrics.business_metrics(Star(feeds))
    return write_summary(
        metrics_df, open_lake(spark, output_root).report(BUSINESS_REPORT)
    )


def etl_metrics(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the counts of rows read, dropped and loaded."""
    counters_df = metrics.run_counters(
        clean_feeds(spark, data_dir, staged=[APPOINTMENTS])
    )
    return write_summary(
        counters_df, open_lake(spark, output_root).report(COUNTERS_REPORT)
    )
