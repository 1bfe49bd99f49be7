"""Denormalize the star schema for reporting tools that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.plans.star import Star, is_high_cost, with_previous_visit
from clinicstar.schema import DIM_APPOINTMENT, DIM_PATIENT, FACT_TREATMENT, TREATMENTS
from clinicstar.sources.tables import Tables, replace_table

DETAIL_COLUMNS = [
    *TREATMENTS.columns,
    "is_high_cost_outlier",
    "patient_id",
    "doctor_id",
    "start_time",
    "appointment_month",
    "has_overlap",
    "patient_name",
    "gender",
    "is_frequent_visitor",
    "doctor_name",
]


def build_visit_details(star: Tables) -> DataFrame:
    """Enrich each visit with its high-cost outlier count and the patient's frequent-visitor flag."""
    outliers_by_visit = (
        star[FACT_TREATMENT.name]
        .filter("is_high_cost_outlier")
        .groupBy("appointment_id")
    )
    patient_flags_df = star[DIM_PATIENT.name].select(
        "patient_id", "is_frequent_visitor"
    )
    visits_df = star[DIM_APPOINTMENT.name]
    counts_df = outliers_by_visit.agg(count("*").alias("outlier_count"))
    # Visits are already partitioned by appointment_id, so joining on it first saves a shuffle.
    visits_with_counts_df = visits_df.join(counts_df, "appointment_id", "left")
    return (
        lookup(
            visits_with_counts_df,
            patient_flags_df,
            ["patient_id"],
            hot=find_hot_groups(visits_df, ["patient_id"]),
        )
        .fillna({"outlier_count": 0})
        .select(*DIM_APPOINTMENT.columns, "is_frequent_visitor", "outlier_count")
    )


def build_treatment_details(star: Star) -> DataFrame:
    """Return one denormalized row per treatment fact, with visit, patient and doctor attributes.

    The dimensions are joined to each other first, so the treatments are shuffled only once.
    """
    base_visits_df = star.feeds.visits
    visits_df = with_previous_visit(base_visits_df).drop("row_seq", "fate")
    for dim_df, join_key in (
        (star.dim_doctor, "doctor_id"),
        (star.dim_patient, "patient_id"),
    ):
        visits_df = lookup(
            visits_df,
            dim_df,
            [join_key],
            hot=find_hot_groups(base_visits_df, [join_key]),
        )
    details_df = lookup(star.feeds.star_treatments, visits_df, ["appointment_id"])
    flagged_df = details_df.withColumn(
        "is_high_cost_outlier", is_high_cost(star.cost_threshold)
    )
    return flagged_df.select(DETAIL_COLUMNS)


def export_treatment_details(star: Star, output_path: str) -> DataFrame:
    """Overwrite the export at ``output_path``, partitioned by month, and return the stored table."""
    return replace_table(
        build_treatment_details(star), output_path, "appointment_month"
    )
