"""Data quality checks on keys and values. They report violations and never fail a run.

They run on the stored star schema, where no violations are expected, and on parsed feeds, where
they show the violations that loading without cleaning would introduce.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from clinicstar.operators.frames import union_with_label, sum_or_zero, union_all
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.plans.star import with_treatment_totals
from clinicstar.schema import (
    APPOINTMENTS,
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    PATIENTS,
    STAR_TABLES,
    TREATMENTS,
    Table,
)
from clinicstar.sources.tables import Tables

_FEED_BY_STAR_TABLE = {
    DIM_PATIENT.name: PATIENTS.name,
    DIM_APPOINTMENT.name: APPOINTMENTS.name,
    FACT_TREATMENT.name: TREATMENTS.name,
}


def _count_unmatched(
    child_df: DataFrame, parent_df: DataFrame, key: str, alias: str
) -> DataFrame:
    """Return a single-row count of the child rows whose key is null or matches no parent.

    Uses one aggregation over the union of both tables. Spark would push an anti join below the
    child aggregation, sending all rows of a hot key to a single task.
    """
    combined = child_df.selectExpr(key, "true AS is_child").union(
        parent_df.selectExpr(key, "false")
    )
    per_key = combined.groupBy(key).agg(
        count_if("is_child").alias("children"), every("is_child").alias("lacks_parent")
    )
    unmatched = per_key.filter(f"lacks_parent OR {key} IS NULL")
    return unmatched.agg(sum_or_zero("children").alias(alias))


def orphan_treatment_count(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return a single-row count of the treatments with no matching appointment."""
    return _count_unmatched(
        treatments, appointments, "appointment_id", "orphan_treatments"
    )


def duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """Return the appointment ids that occur more than once. Null ids form one group."""
    counts = appointments.groupBy("appointment_id").agg(
        count("*").alias("duplicate_count")
    )
    return counts.filter("duplicate_count > 1")


def invalid_duration_count(appointments: DataFrame) -> DataFrame:
    """Return a single-row count of the appointments with a null or non-positive duration."""
    is_invalid = expr("(visit_duration_minutes > 0) IS NOT TRUE")
    return appointments.agg(count_if(is_invalid).alias("invalid_duration_count"))


def constraint_violations(
    tables: Tables, schemas: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Count the violations of each primary key, not-null and foreign key constraint.

    Parquet tables enforce none of these. Foreign keys to tables not in ``tables`` are skipped.
    """
    return union_with_label(
        {
            table.name: _count_table_violations(table, tables)
            for table in schemas
            if table.name in tables
        }
    )


def _count_table_violations(table: Table, tables: Tables) -> DataFrame:
    df = tables[table.name]
    counts = {f"pk_{table.key}": count("*") - count_distinct(table.key)}
    for field in table.fields[1:]:
        if field.required:
            counts[f"not_null_{field.name}"] = count_if(isnull(field.name))
    counts_map = map_from_arrays(lit(list(counts)), array(*counts.values()))
    column_violations = df.agg(counts_map.alias("counts")).select(
        explode("counts").alias("constraint_name", "violations")
    )
    fk_violations = (
        _count_unmatched(
            df.filter(isnotnull(field.name)),
            tables[field.parent],
            field.name,
            "violations",
        ).withColumn("constraint_name", lit(f"fk_{field.name}"))
        for field in table.fields
        if field.parent in tables
    )
    return union_all([column_violations, *fk_violations])


def feed_constraint_violations(parsed: Tables) -> DataFrame:
    """Count the star schema violations that loading parsed feeds without cleaning would cause."""
    star_tables = {table: parsed[feed] for table, feed in _FEED_BY_STAR_TABLE.items()}
    return constraint_violations(star_tables).replace(
        _FEED_BY_STAR_TABLE, subset="table_name"
    )


def summarise_tables(tables: Tables) -> DataFrame:
    """Count the rows, distinct keys and flagged rows in each table.

    The key is a table's first column, and a row is flagged if any boolean column is true.
    """

    def summarise_table(df: DataFrame) -> DataFrame:
        flag_cols = [name for name, data_type in df.dtypes if data_type == "boolean"]
        return df.agg(
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
            count_if(expr(" OR ".join(flag_cols) or "false")).alias("flagged_rows"),
        )

    return union_with_label({name: summarise_table(df) for name, df in tables.items()})


def patient_control_totals(star: Tables) -> DataFrame:
    """Add totals from the other three tables to the patient dimension, to reconcile a transfer."""
    visits = star[DIM_APPOINTMENT.name].select(
        "appointment_id", "patient_id", "doctor_id"
    )
    per_doctor = (
        with_treatment_totals(visits, star[FACT_TREATMENT.name])
        .groupBy("patient_id", "doctor_id")
        .agg(
            count("*").alias("visits"),
            F.sum("treatment_count").alias("treatments"),
            F.sum("total_treatment_cost").alias("cost"),
        )
    )
    doctors = star[DIM_DOCTOR.name].selectExpr("doctor_id", "true AS is_listed")
    hot_keys = find_hot_groups(visits, ["doctor_id"])
    totals = (
        lookup(per_doctor, doctors, ["doctor_id"], "left", hot_keys)
        .groupBy("patient_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            count("is_listed").alias("doctor_count"),
            F.sum("treatments").alias("treatment_count"),
            F.sum("cost").alias("total_cost"),
        )
    )
    return (
        star[DIM_PATIENT.name]
        .join(totals, "patient_id", "left")
        .fillna(0, totals.columns[1:])
    )
