"""The ten standard reports, computed directly from the raw feeds.

Each builds only the part of the star schema it needs, with measures cast to their Gold types. To
run several, refresh the warehouse once and use ``clinicstar.jobs.reporting``.
"""

from pyspark.sql import DataFrame, SparkSession

from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.operators.sizing import stage_for_skew_detection
from clinicstar.plans import analytics, star
from clinicstar.queries import clean_feeds
from clinicstar.schema import APPOINTMENTS, DIM_APPOINTMENT, FACT_TREATMENT, TREATMENTS
from clinicstar.sources.gold import conform_to_schema


def most_common_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank treatment types by frequency."""
    return analytics.most_common_treatments(
        clean_feeds(spark, data_dir).star_treatments
    )


def avg_visits_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average visit count among patients with at least one visit."""
    return analytics.avg_visits_per_patient(clean_feeds(spark, data_dir).visits)


def monthly_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per month."""
    return analytics.monthly_appointments(clean_feeds(spark, data_dir).visits)


def total_cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each patient's treatment cost from visit totals rounded to cents."""
    feeds = clean_feeds(spark, data_dir)
    enriched = star.with_treatment_totals(
        feeds.unlinked(APPOINTMENTS), feeds.unlinked(TREATMENTS)
    )
    conformed = conform_to_schema(enriched, DIM_APPOINTMENT)
    return cast_decimals_to_double(
        analytics.total_cost_per_patient(feeds.patients, conformed)
    )


def avg_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration of each treatment type."""
    feeds = clean_feeds(spark, data_dir)
    return analytics.avg_duration_by_type(
        conform_to_schema(feeds.star_treatments, FACT_TREATMENT)
    )


def overlapping_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that start before the same patient's previous visit ends."""
    feeds = clean_feeds(spark, data_dir)
    appointments = feeds.unlinked(APPOINTMENTS).select("row_seq", *APPOINTMENTS.columns)
    with_previous = star.with_previous_visit(stage_for_skew_detection(appointments))
    overlaps = stage_for_skew_detection(with_previous.filter("has_overlap"))
    return analytics.overlapping_appointments(feeds.patients, overlaps)


def frequent_visits(
    spark: SparkSession, data_dir: str, threshold: int = star.VISIT_THRESHOLD
) -> DataFrame:
    """Return the patient-month pairs with more than ``threshold`` visits."""
    feeds = clean_feeds(spark, data_dir)
    return analytics.frequent_visits(feeds.visits, threshold)


def treatments_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the treatments across each doctor's visits."""
    feeds = clean_feeds(spark, data_dir)
    counts = analytics.count_treatments_by(
        "doctor_id", feeds.visits, feeds.unlinked(TREATMENTS)
    )
    return analytics.rank_doctors_by_treatments(star.with_doctor_name(counts))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of treatments by cost."""
    facts = star.Star(clean_feeds(spark, data_dir, staged=[TREATMENTS])).fact_treatment
    return cast_decimals_to_double(
        analytics.cost_outliers(conform_to_schema(facts, FACT_TREATMENT))
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatments per patient for each signup cohort."""
    feeds = clean_feeds(spark, data_dir)
    return analytics.signup_cohorts(
        star.with_signup_month(feeds.patients),
        feeds.unlinked(APPOINTMENTS),
        feeds.unlinked(TREATMENTS),
    )
