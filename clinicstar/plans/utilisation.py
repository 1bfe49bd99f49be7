"""Clinic utilisation and doctor workload reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from clinicstar.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    to_micros,
    micros_between,
    format_month,
    month_index,
    sum_micros,
)
from clinicstar.operators.episodes import number_episodes
from clinicstar.operators.intervals import (
    to_boundary_events,
    with_open_interval_count,
    with_incremental_coverage,
    with_next_start,
)
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.sizing import stage_for_skew_detection
from clinicstar.plans.star import with_treatment_totals
from clinicstar.sources.scratch import stage

RETURN_PERIOD = timedelta(days=30)
EPISODE_LENGTH = timedelta(days=30)

_INTERVAL = ["start_time", "end_time", "row_seq"]


def double_bookings(visits: DataFrame) -> DataFrame:
    """Count the patient's and the doctor's earlier visits still open at the start of each visit.

    Unlike ``has_overlap``, this detects overlaps with any earlier visit, not just the previous one.
    """
    roles = ("patient", "doctor")
    intervals = visits.select("appointment_id", "patient_id", "doctor_id", *_INTERVAL)
    role_intervals = stage_for_skew_detection(intervals).select(
        "appointment_id",
        *_INTERVAL,
        posexplode(array([f"{role}_id" for role in roles])).alias("role", "id"),
    )
    open_counts = with_open_interval_count(
        role_intervals, ["role", "id"], "row_seq", "open_visits"
    )
    return open_counts.groupBy("appointment_id").agg(
        *(
            F.max(when(col("role") == role_index, col(column))).alias(
                f"{role}_{column}"
            )
            for column in ("id", "open_visits")
            for role_index, role in enumerate(roles)
        )
    )


def doctor_monthly_workload(visits: DataFrame, treatments: DataFrame) -> DataFrame:
    """Aggregate visits, patients, minutes and treatment costs per doctor and month.

    ``booked_minutes`` sums visit durations; ``busy_minutes`` counts overlapping time once.
    """
    group_keys = ["doctor_id", "appointment_month"]
    enriched = with_treatment_totals(visits, treatments).select(
        *group_keys, "patient_id", *_INTERVAL, "treatment_count", "total_treatment_cost"
    )
    coverage = with_incremental_coverage(
        stage_for_skew_detection(enriched), group_keys, "row_seq", "new"
    )
    duration = micros_between(col("start_time"), col("end_time"))
    return coverage.groupBy(group_keys).agg(
        count("*").alias("visit_count"),
        count_distinct("patient_id").alias("patient_count"),
        (sum_micros(duration).cast("double") / MICROS_PER_MINUTE).alias(
            "booked_minutes"
        ),
        (sum_micros(col("new")).cast("double") / MICROS_PER_MINUTE).alias(
            "busy_minutes"
        ),
        F.sum("treatment_count").alias("treatment_count"),
        F.sum("total_treatment_cost").alias("total_cost"),
    )


def daily_peaks(visits: DataFrame) -> DataFrame:
    """Return the peak concurrent visits and earliest peak time for each day with a visit start.

    A sweep line runs over each day independently, relative to the number of visits open at
    midnight. That offset is then added as the cumulative net change of all earlier days.
    """
    events = stage(
        to_boundary_events(visits)
        .groupBy("at")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 1).alias("starts"))
    ).withColumn("visit_day", col("at").cast("date"))
    running_totals = running(
        events, ["visit_day"], ["at"], {"before": Earlier.total("change")}
    )
    daily_stats = stage(
        running_totals.groupBy("visit_day").agg(
            F.sum("starts").alias("visits_started"),
            F.sum("change").alias("net_change"),
            F.min("at").alias("first_change"),
            F.min(struct(expr("-(before + change) AS fall"), "at")).alias("top"),
        )
    )
    with_offsets = running(
        daily_stats, [], ["visit_day"], {"overnight": Earlier.total("net_change")}
    )
    midnight = col("visit_day").cast("timestamp_ntz")
    peak_delta = -col("top.fall")
    peaks_at_midnight = (peak_delta <= 0) & (col("first_change") > midnight)
    return with_offsets.filter("visits_started > 0").select(
        "visit_day",
        "visits_started",
        (col("overnight") + when(peaks_at_midnight, 0).otherwise(peak_delta)).alias(
            "peak_open_visits"
        ),
        when(peaks_at_midnight, midnight).otherwise(col("top.at")).alias("peak_time"),
    )


def first_visit_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by the month of the first visit."""
    month = trunc(col("start_time").cast("date"), "month")
    # Partitions of both windows hold one row per calendar month, regardless of visit count.
    active_months = visits.select("patient_id", month.alias("month")).distinct()
    with_cohort = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("patient_id"))
    )
    months_since = month_index(col("month")) - month_index(col("cohort"))
    counts = with_cohort.groupBy(
        format_month(col("cohort")).alias("cohort_month"),
        months_since.cast("bigint").alias("months_since"),
    ).agg(count("*").alias("active_patients"))
    size = min_by("active_patients", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    with_cohort_size = counts.withColumn("cohort_size", size)
    return with_cohort_size.withColumn(
        "retention", expr("active_patients / cohort_size")
    )


def return_rates(visits: DataFrame, within: timedelta = RETURN_PERIOD) -> DataFrame:
    """Compute each doctor's return rate, counting returns to any doctor ``within`` the period."""
    intervals = stage_for_skew_detection(
        visits.select("patient_id", "doctor_id", *_INTERVAL)
    )
    with_next_visit = with_next_start(intervals, ["patient_id"], "row_seq", "back_at")
    gap = micros_between(col("end_time"), col("back_at"))
    return_gap = when(gap <= to_micros(within), gap)
    avg_return_gap = try_divide(
        sum_micros(return_gap).cast("double"), count(return_gap)
    )
    return with_next_visit.groupBy("doctor_id").agg(
        count("*").alias("visit_count"),
        count(return_gap).alias("returned_count"),
        (count(return_gap) / count("*")).alias("return_rate"),
        (avg_return_gap / MICROS_PER_DAY).alias("avg_wait_days"),
    )


def care_episodes(
    visits: DataFrame, treatments: DataFrame, length: timedelta = EPISODE_LENGTH
) -> DataFrame:
    """Group each patient's visits into episodes, each spanning ``length`` from its first visit."""
    enriched = with_treatment_totals(visits, treatments)
    intervals = stage(enriched.select("patient_id", *_INTERVAL, "total_treatment_cost"))
    numbered = number_episodes(intervals, "patient_id", "row_seq", length)
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("start_time").alias("episode_start"),
        F.max("end_time").alias("episode_end"),
        count("*").alias("visit_count"),
        F.sum("total_treatment_cost").alias("total_cost"),
    )
