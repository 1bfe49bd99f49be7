"""Treatment mix and cost reports.

``treatments`` refers to the treatments in the star schema. Reports by month or patient require them
to be joined to their visits, as in ``CleanFeeds.treatments_with_visit``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from clinicstar.functions.clock import age_in_years
from clinicstar.operators.dedup import top_k_per_group
from clinicstar.operators.frames import sum_or_zero
from clinicstar.operators.percentiles import exact_percentile_by
from clinicstar.operators.skew import lookup
from clinicstar.operators.trimming import trim_bounds
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.star import (
    HIGH_COST_PERCENTILE,
    high_cost_threshold,
    is_high_cost,
)
from clinicstar.schema import APPOINTMENTS, TREATMENTS
from clinicstar.sources.scratch import stage

AGE_BAND_YEARS = 10


def patient_summary(feeds: CleanFeeds) -> DataFrame:
    """Summarise each cleaned patient's visits, doctors, costs and most frequent treatment type."""
    visit_stats = feeds.visits.groupBy("patient_id").agg(
        count("*").alias("visit_count"),
        count_distinct("doctor_id").alias("doctor_count"),
        F.min("start_time").alias("first_visit"),
        F.max("start_time").alias("last_visit"),
    )
    treatments = stage(
        feeds.treatments_with_visit.select("patient_id", "treatment_type", "cost")
    )
    by_type = treatments.groupBy("patient_id", "treatment_type").agg(
        count("*").alias("given"),
        F.sum("cost").alias("billed"),
        count_if(is_high_cost(high_cost_threshold(treatments))).alias("outliers"),
    )
    most_frequent_type = F.min(struct(-col("given"), "treatment_type"))[
        "treatment_type"
    ]
    treatment_stats = by_type.groupBy("patient_id").agg(
        F.sum("given").alias("treatment_count"),
        F.sum("billed").alias("total_cost"),
        F.sum("outliers").alias("outlier_count"),
        most_frequent_type.alias("usual_treatment"),
    )
    return (
        feeds.patients.select("patient_id")
        .join(visit_stats, "patient_id", "left")
        .join(treatment_stats, "patient_id", "left")
        .fillna(0)
    )


def cost_by_month_and_type(treatments: DataFrame) -> DataFrame:
    """Aggregate treatments, patients and cost by month and type, with subtotals and grand total."""
    grains = lit(["month_type", "month", "type", "total"])
    # Pre-aggregate because the cube expands each input row into four.
    by_patient = treatments.groupBy(
        "appointment_month", "treatment_type", "patient_id"
    ).agg(count("*").alias("given"), F.sum("cost").alias("cost"))
    cube = by_patient.cube("appointment_month", "treatment_type").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("given").alias("treatment_count"),
        count_distinct("patient_id").alias("patient_count"),
        F.sum("cost").alias("total_cost"),
    )
    avg_cost = col("total_cost").cast("double") / col("treatment_count")
    return cube.select("grain", *cube.drop("grain").columns, avg_cost.alias("avg_cost"))


def cost_outliers_by_type(
    treatments: DataFrame, percent: float = HIGH_COST_PERCENTILE
) -> DataFrame:
    """Return treatments at or above the high-cost percentile for their type, including ties."""
    costs = stage(treatments.select("treatment_id", "treatment_type", "cost"))
    thresholds = stage(exact_percentile_by(costs, ["treatment_type"], "cost", percent))
    return (
        lookup(costs, thresholds, ["treatment_type"])
        .filter("cost >= upper")
        .selectExpr(
            *costs.columns, "percentile AS type_threshold", "cost > lower AS is_above"
        )
    )


def treatment_mix(feeds: CleanFeeds) -> DataFrame:
    """Compute the count, cost and share of each treatment type per age band and gender.

    Age is calculated as of the visit date. The age band is null if the birth date is after it.
    """
    visits = feeds.join_parents(
        APPOINTMENTS, feeds.patients.select("patient_id", "dob", "gender")
    )
    age = age_in_years(col("dob"), col("start_time"))
    age_band = when(age >= 0, age - age % AGE_BAND_YEARS)
    cohorts = visits.select("appointment_id", age_band.alias("age_band"), "gender")
    treatments = feeds.join_parents(TREATMENTS, cohorts)
    aggregated = treatments.groupBy("age_band", "gender", "treatment_type").agg(
        count("*").alias("treatment_count"), F.sum("cost").alias("total_cost")
    )
    # Use a struct as the join key so that a null age band or gender still matches.
    cohort = struct("age_band", "gender").alias("cohort")
    mix = stage(aggregated.select(cohort, *aggregated.columns[2:]))
    cohort_totals = mix.groupBy("cohort").agg(
        F.sum("treatment_count").alias("in_cohort")
    )
    return lookup(mix, cohort_totals, ["cohort"]).selectExpr(
        "cohort.*", *mix.columns[1:], "treatment_count / in_cohort AS share"
    )


def top_cost_patients(treatments: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` patients by cost, with their share of the monthly total."""
    month_col = "appointment_month"
    spending = treatments.groupBy(month_col, "patient_id").agg(
        F.sum("cost").alias("total_cost")
    )
    top_k = top_k_per_group(
        spending, [month_col], [desc("total_cost"), "patient_id"], k, "cost_rank"
    )
    totals = spending.groupBy(month_col).agg(
        F.sum("total_cost").cast("double").alias("month_cost")
    )
    share = try_divide(col("total_cost").cast("double"), "month_cost")
    return top_k.join(totals, month_col).select(
        month_col,
        col("cost_rank").cast("bigint"),
        "patient_id",
        "total_cost",
        share.alias("month_share"),
    )


def trimmed_cost_baseline(treatments: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each type's baseline cost range by sigma clipping until no outliers remain."""
    counts = stage(
        treatments.groupBy("treatment_type", "cost")
        .count()
        .toDF("group", "value", "count")
    )
    with_bounds = lookup(counts, trim_bounds(counts, sigmas), ["group"])
    is_inlier = expr("value BETWEEN low AND high")
    inlier_cost = when(is_inlier, col("value"))
    inlier_count = when(is_inlier, col("count"))
    return with_bounds.groupBy(col("group").alias("treatment_type")).agg(
        F.sum(inlier_count).alias("kept_count"),
        sum_or_zero(when(~is_inlier, col("count"))).alias("removed_count"),
        F.max("steps").alias("rounds"),
        (F.sum(inlier_cost.cast("double") * inlier_count) / F.sum(inlier_count)).alias(
            "mean_cost"
        ),
        F.min(inlier_cost).alias("min_cost"),
        F.max(inlier_cost).alias("max_cost"),
    )
