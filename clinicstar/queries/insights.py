"""Utilisation, workload, spending and identity resolution reports beyond the ten standard ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.plans import estimates, identity, spending, utilisation
from clinicstar.queries import clean_feeds
from clinicstar.schema import APPOINTMENTS, TREATMENTS


def overlap_any_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's and the doctor's earlier visits still open at the start of each visit."""
    return utilisation.double_bookings(clean_feeds(spark, data_dir).visits)


def doctor_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patients, booked time, busy time and billed cost per doctor and month."""
    feeds = clean_feeds(spark, data_dir)
    return cast_decimals_to_double(
        utilisation.doctor_monthly_workload(feeds.visits, feeds.unlinked(TREATMENTS))
    )


def daily_peak_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent visits per day."""
    return utilisation.daily_peaks(clean_feeds(spark, data_dir).visits)


def first_visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by the month of the first visit."""
    return utilisation.first_visit_retention(clean_feeds(spark, data_dir).visits)


def return_visit_rate(
    spark: SparkSession, data_dir: str, within: timedelta = utilisation.RETURN_PERIOD
) -> DataFrame:
    """Compute each doctor's share of visits followed by a return visit ``within`` the period."""
    return utilisation.return_rates(clean_feeds(spark, data_dir).visits, within)


def care_episodes(
    spark: SparkSession, data_dir: str, length: timedelta = utilisation.EPISODE_LENGTH
) -> DataFrame:
    """Group each patient's visits into episodes of care and compute the cost of each."""
    feeds = clean_feeds(spark, data_dir)
    return cast_decimals_to_double(
        utilisation.care_episodes(feeds.visits, feeds.unlinked(TREATMENTS), length)
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's visits, doctors, costs and most frequent treatment type."""
    return cast_decimals_to_double(
        spending.patient_summary(clean_feeds(spark, data_dir, staged=[APPOINTMENTS]))
    )


def cost_by_month_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate treatments, patients and cost by month and type, with subtotals and grand total."""
    feeds = clean_feeds(spark, data_dir)
    return cast_decimals_to_double(
        spending.cost_by_month_and_type(feeds.treatments_with_visit)
    )


def cost_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% by cost per type, so expensive types do not mask outliers in cheap ones."""
    return cast_decimals_to_double(
        spending.cost_outliers_by_type(clean_feeds(spark, data_dir).star_treatments)
    )


def treatment_mix_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, cost and share of each treatment type per age band and gender."""
    return cast_decimals_to_double(spending.treatment_mix(clean_feeds(spark, data_dir)))


def top_cost_patients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` patients by cost, with their share of the monthly total."""
    feeds = clean_feeds(spark, data_dir)
    return cast_decimals_to_double(
        spending.top_cost_patients(feeds.treatments_with_visit, k)
    )


def trimmed_cost_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3
) -> DataFrame:
    """Compute each type's baseline cost range by sigma clipping until no outliers remain."""
    feeds = clean_feeds(spark, data_dir)
    return cast_decimals_to_double(
        spending.trimmed_cost_baseline(feeds.star_treatments, sigmas)
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cost and visit duration, monthly and overall."""
    feeds = clean_feeds(spark, data_dir, staged=[APPOINTMENTS])
    return estimates.monthly_percentiles(feeds.visits, feeds.treatments_with_visit)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts for each treatment type per month, per year and overall."""
    return estimates.distinct_patients(
        clean_feeds(spark, data_dir).treatments_with_visit
    )


def patient_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patient ids with the same birth date and names within edit distance 1."""
    return identity.match_pairs(clean_feeds(spark, data_dir).patients)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient a master id shared by all directly or transitively matching records."""
    return identity.identity_clusters(clean_feeds(spark, data_dir).patients)
