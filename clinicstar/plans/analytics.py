"""The ten standard reports on the star schema.

Parameters are named after the Gold tables, but accept any DataFrame with the required columns.
Reports aggregate the many side before joining, so placeholder IDs do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, desc, try_divide

from clinicstar.operators.frames import sum_or_zero
from clinicstar.operators.skew import lookup
from clinicstar.plans.star import (
    VISIT_THRESHOLD,
    frequent_months,
    high_cost_threshold,
    is_high_cost,
)


def most_common_treatments(fact_treatment: DataFrame) -> DataFrame:
    """Count treatments by type, most frequent first."""
    counts = fact_treatment.groupBy("treatment_type").agg(
        count("*").alias("treatment_count")
    )
    return counts.orderBy(desc("treatment_count"), "treatment_type")


def avg_visits_per_patient(dim_appointment: DataFrame) -> DataFrame:
    """Return the mean visit count of patients with at least one visit, or null if there are none."""
    visit_counts = dim_appointment.groupBy("patient_id").count()
    return visit_counts.agg(avg("count").alias("average_visits_per_patient"))


def monthly_appointments(dim_appointment: DataFrame) -> DataFrame:
    """Count visits by start month, in chronological order."""
    by_month = dim_appointment.groupBy("appointment_month")
    return by_month.agg(count("*").alias("total_appointments")).orderBy(
        "appointment_month"
    )


def total_cost_per_patient(
    dim_patient: DataFrame, dim_appointment: DataFrame
) -> DataFrame:
    """Return the total treatment cost of each patient with at least one visit, highest first."""
    totals = dim_appointment.groupBy("patient_id").agg(
        F.sum("total_treatment_cost").alias("total_cost")
    )
    patient_costs = dim_patient.select("patient_id", "patient_name").join(
        totals, "patient_id"
    )
    return patient_costs.orderBy(desc("total_cost"), "patient_id")


def avg_duration_by_type(fact_treatment: DataFrame) -> DataFrame:
    """Return the mean duration of each treatment type, longest first."""
    # Divide as doubles, because avg() on a scale-2 decimal would round to six decimal places.
    avg_duration = try_divide(
        F.sum("duration_minutes").cast("double"), count("duration_minutes")
    )
    averages = fact_treatment.groupBy("treatment_type").agg(
        avg_duration.alias("avg_duration_minutes")
    )
    return averages.orderBy(desc("avg_duration_minutes"), "treatment_type")


def overlapping_appointments(
    dim_patient: DataFrame, dim_appointment: DataFrame
) -> DataFrame:
    """Return visits that start before the same patient's previous visit has ended."""
    visit_columns = ["appointment_id", "start_time", "end_time"]
    overlaps = dim_appointment.filter("has_overlap").select(
        "patient_id", *visit_columns
    )
    enriched = lookup(
        overlaps, dim_patient.select("patient_id", "patient_name"), ["patient_id"]
    )
    return enriched.select("patient_id", "patient_name", *visit_columns)


def frequent_visits(
    dim_appointment: DataFrame, threshold: int = VISIT_THRESHOLD
) -> DataFrame:
    """Return patient-months with more than ``threshold`` visits, highest count first."""
    patient_months = frequent_months(dim_appointment, threshold)
    return patient_months.orderBy(
        desc("monthly_visits"), "patient_id", "appointment_month"
    )


def count_treatments_by(
    group_key: str, dim_appointment: DataFrame, fact_treatment: DataFrame
) -> DataFrame:
    """Count ``treatments`` per patient or doctor, omitting those with none."""
    per_visit = fact_treatment.groupBy("appointment_id").agg(
        count("treatment_id").alias("given")
    )
    joined = dim_appointment.select("appointment_id", group_key).join(
        per_visit, "appointment_id"
    )
    return joined.groupBy(group_key).agg(F.sum("given").alias("treatments"))


def rank_doctors_by_treatments(doctors: DataFrame) -> DataFrame:
    """Return each doctor's ID, name and treatment count, sorted by ``treatments`` descending."""
    report = doctors.selectExpr(
        "doctor_id", "doctor_name", "treatments AS total_treatments"
    )
    return report.orderBy(desc("total_treatments"), "doctor_id")


def treatments_per_doctor(
    dim_doctor: DataFrame, dim_appointment: DataFrame, fact_treatment: DataFrame
) -> DataFrame:
    """Count treatments per doctor, highest first, omitting doctors with none."""
    counts = count_treatments_by("doctor_id", dim_appointment, fact_treatment)
    return rank_doctors_by_treatments(dim_doctor.join(counts, "doctor_id"))


def cost_outliers(fact_treatment: DataFrame) -> DataFrame:
    """Return the top 1% of treatments by stored cost, including ties, highest first.

    The threshold is recomputed from the stored costs; the stored flag is ignored.
    """
    outliers = fact_treatment.filter(is_high_cost(high_cost_threshold(fact_treatment)))
    return outliers.orderBy(desc("cost"), "treatment_id")


def signup_cohorts(
    dim_patient: DataFrame, dim_appointment: DataFrame, fact_treatment: DataFrame
) -> DataFrame:
    """Return patient count, treatment count and treatments per patient by cohort, oldest first."""
    counts = count_treatments_by("patient_id", dim_appointment, fact_treatment)
    cohorts = (
        dim_patient.join(counts, "patient_id", "left")
        .groupBy("signup_month")
        .agg(
            count_distinct("patient_id").alias("patient_count"),
            sum_or_zero("treatments").alias("treatment_count"),
        )
    )
    ratio = try_divide("treatment_count", "patient_count")
    return cohorts.withColumn("treatments_per_patient", ratio).orderBy("signup_month")
