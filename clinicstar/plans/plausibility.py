"""Cross-record checks for rows that are individually valid but inconsistent with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, min_by, when

from clinicstar.functions.clock import age_in_years, minutes_between
from clinicstar.operators.percentiles import exact_percentile
from clinicstar.operators.skew import lookup
from clinicstar.plans.linking import CleanFeeds
from clinicstar.schema import APPOINTMENTS, TREATMENTS
from clinicstar.sources.scratch import stage

MAX_PLAUSIBLE_AGE = 120
PLACEHOLDER_FACTOR = 20


def implausible_visits(
    feeds: CleanFeeds, max_age: int = MAX_PLAUSIBLE_AGE
) -> DataFrame:
    """Return visits inconsistent with their patient or treatments, one row per ``finding``.

    Treatments can overlap, so only the longest is compared with the visit duration.
    """
    max_durations = (
        feeds.unlinked(TREATMENTS)
        .groupBy("appointment_id")
        .agg(F.max("duration_minutes").cast("double").alias("longest_treatment"))
    )
    visits = feeds.join_parents(
        APPOINTMENTS, feeds.patients.select("patient_id", "dob")
    )
    start = col("start_time")
    end = col("end_time")
    age = age_in_years(col("dob"), start)
    rules = {
        "before_birth": age < 0,
        "implausible_age": age > max_age,
        "treatment_outlasts_visit": col("longest_treatment")
        > minutes_between(start, end),
    }
    findings = array([when(is_violated, name) for name, is_violated in rules.items()])
    return (
        visits.join(max_durations, "appointment_id", "left")
        .select("appointment_id", "patient_id", explode(findings).alias("finding"))
        .filter(isnotnull("finding"))
    )


def repeated_charges(
    treatments: DataFrame, placeholder_factor: int = PLACEHOLDER_FACTOR
) -> DataFrame:
    """Find charges billed more than once for the same visit under different treatment ids.

    Deduplicating by id cannot catch these. ``repeat_count`` and ``repeated_cost`` exclude the first
    charge, which is assumed to be the original. ``is_stand_in`` flags placeholder visits, whose
    ``visit_treatment_count`` exceeds ``placeholder_factor`` times the median for billed visits.
    These collect charges for many patients (e.g. a front desk's standing appointment), so
    identical charges are expected.
    """
    charge_cols = ["appointment_id", "treatment_type", "duration_minutes", "cost"]
    charges = stage(
        treatments.groupBy(charge_cols).agg(
            min_by("treatment_id", "row_seq").alias("first_treatment_id"),
            (count("*") - 1).alias("repeat_count"),
        )
    )
    repeat_count = col("repeat_count")
    count_col = "visit_treatment_count"
    per_visit = stage(
        charges.groupBy("appointment_id").agg(F.sum(repeat_count + 1).alias(count_col))
    )
    median = exact_percentile(per_visit, count_col, 50)
    repeated_cost = col("cost").cast("double") * repeat_count
    duplicates = charges.filter(repeat_count > 0).withColumn(
        "repeated_cost", repeated_cost
    )
    is_placeholder = col(count_col) > placeholder_factor * (
        median.value if median else 0
    )
    return lookup(duplicates, per_visit, ["appointment_id"]).withColumn(
        "is_stand_in", is_placeholder
    )
