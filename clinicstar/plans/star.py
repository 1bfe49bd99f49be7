"""Build the star schema: three dimension tables and the treatment fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnotnull, lit

from clinicstar.concurrency import locked_cached_property
from clinicstar.functions.amounts import exact_mean
from clinicstar.functions.clock import format_month, utc_now, timestamp_ntz_literal
from clinicstar.operators.frames import sum_or_zero
from clinicstar.operators.percentiles import Percentile, exact_percentile
from clinicstar.operators.running import Earlier, running
from clinicstar.plans.cleaning import standardise
from clinicstar.plans.linking import CleanFeeds, LinkedRows
from clinicstar.schema import (
    APPOINTMENTS,
    DIM_APPOINTMENT,
    DIM_PATIENT,
    STAR_TABLES,
    TREATMENTS,
    Table,
)

# A patient with more visits than this in one calendar month is a frequent visitor.
VISIT_THRESHOLD = 3
# A treatment that costs at least this percentile of all costs is a high-cost outlier.
HIGH_COST_PERCENTILE = 99

TREATMENT_TOTALS = [
    "total_treatment_cost",
    "avg_treatment_cost",
    "treatment_count",
    "total_treatment_duration",
]
VISIT_ORDER = ["start_time", "row_seq"]


def treatment_totals(treatments: DataFrame) -> DataFrame:
    """Aggregate treatments by appointment, ignoring null ids and null values."""
    return (
        treatments.filter(isnotnull("appointment_id"))
        .groupBy("appointment_id")
        .agg(
            sum_or_zero("cost").alias("total_treatment_cost"),
            exact_mean(F.sum("cost"), count("cost")).alias("avg_treatment_cost"),
            count("treatment_id").alias("treatment_count"),
            sum_or_zero("duration_minutes").alias("total_treatment_duration"),
        )
    )


def with_treatment_totals(appointments: DataFrame, treatments: DataFrame) -> DataFrame:
    """Add the four treatment totals, defaulting to 0 for appointments without treatments.

    Treatments are aggregated before the join to avoid skew from appointments with many treatments.
    """
    joined = appointments.join(treatment_totals(treatments), "appointment_id", "left")
    return joined.fillna(0, TREATMENT_TOTALS)


def with_previous_visit(visits: DataFrame) -> DataFrame:
    """Add the id and end time of the patient's previous visit, and the ``has_overlap`` flag.

    Only the immediately preceding visit is compared, so overlaps with older visits are not
    detected. Back-to-back visits do not count as overlapping.
    """
    lag_columns = {
        "previous_appointment_id": Earlier.nearest("appointment_id"),
        "previous_end_time": Earlier.nearest("end_time"),
    }
    lagged = running(visits, ["patient_id"], VISIT_ORDER, lag_columns)
    return lagged.withColumn(
        "has_overlap", expr("(start_time < previous_end_time) IS TRUE")
    )


def frequent_months(visits: DataFrame, threshold: int = VISIT_THRESHOLD) -> DataFrame:
    """Return ``monthly_visits`` for each patient and month with more than ``threshold`` visits."""
    grouped = visits.groupBy("patient_id", "appointment_month")
    return grouped.agg(count("*").alias("monthly_visits")).filter(
        col("monthly_visits") > threshold
    )


def high_cost_threshold(treatments: DataFrame) -> Percentile | None:
    """Compute the high-cost outlier threshold, or return ``None`` if there are no costs."""
    return exact_percentile(treatments, "cost", HIGH_COST_PERCENTILE)


def is_high_cost(threshold: Percentile | None) -> Column:
    """Flag a ``cost`` at or above the threshold. Only valid for costs used to compute it."""
    return lit(False) if threshold is None else col("cost") >= threshold.upper


def with_signup_month(patients: DataFrame, signup_date_col: str = "dob") -> DataFrame:
    """Add the cohort month. The feed has no signup date, so it defaults to the month of birth."""
    return patients.withColumn("signup_month", format_month(col(signup_date_col)))


def dim_patient(patients: DataFrame, frequent_visit_months: DataFrame) -> DataFrame:
    """Build the dimension of all cleaned patients, with cohort month and frequent visitor flag."""
    flags = (
        frequent_visit_months.select("patient_id")
        .distinct()
        .withColumn("is_frequent_visitor", lit(True))
    )
    return (
        with_signup_month(patients)
        .join(flags, "patient_id", "left")
        .fillna({"is_frequent_visitor": False})
        .select(DIM_PATIENT.columns)
    )


def with_doctor_name(df: DataFrame) -> DataFrame:
    """Add ``doctor_name``. There is no doctor feed, so the name is derived from the id."""
    name = concat_ws(" ", lit("Doctor"), col("doctor_id").cast("string"))
    return df.withColumn("doctor_name", name)


def dim_doctor(visits: DataFrame) -> DataFrame:
    """Build the doctor dimension from the distinct doctor ids in ``visits``."""
    return with_doctor_name(visits.select("doctor_id").distinct())


def dim_appointment(visits: DataFrame, treatments: DataFrame) -> DataFrame:
    """Build the appointment dimension, with treatment totals and the overlap flag."""
    enriched = with_treatment_totals(with_previous_visit(visits), treatments)
    # Derive visit duration and month last to keep those columns out of the shuffles.
    return standardise(enriched, APPOINTMENTS).select(DIM_APPOINTMENT.columns)


def fact_treatment(
    treatments: DataFrame, threshold: Percentile | None, load_time: datetime
) -> DataFrame:
    """Build the treatment fact table, with the high-cost flag and load timestamp."""
    return treatments.select(
        *TREATMENTS.columns,
        is_high_cost(threshold).alias("is_high_cost_outlier"),
        timestamp_ntz_literal(load_time).alias("load_timestamp"),
    )


class Star:
    """Star schema over cleaned feeds. Each table's plan is built lazily on first access."""

    def __init__(
        self,
        feeds: CleanFeeds | LinkedRows,
        visit_threshold: int = VISIT_THRESHOLD,
        load_time: datetime | None = None,
    ):
        self.feeds = feeds
        self.visit_threshold = visit_threshold
        self.load_time = load_time or utc_now()

    @locked_cached_property
    def cost_threshold(self) -> Percentile | None:
        return high_cost_threshold(self.feeds.star_treatments)

    @locked_cached_property
    def dim_patient(self) -> DataFrame:
        frequent_visit_months = frequent_months(self.feeds.visits, self.visit_threshold)
        return dim_patient(self.feeds.patients, frequent_visit_months)

    @locked_cached_property
    def dim_doctor(self) -> DataFrame:
        return dim_doctor(self.feeds.visits)

    @locked_cached_property
    def dim_appointment(self) -> DataFrame:
        return dim_appointment(self.feeds.visits, self.feeds.star_treatments)

    @locked_cached_property
    def fact_treatment(self) -> DataFrame:
        return fact_treatment(
            self.feeds.star_treatments, self.cost_threshold, self.load_time
        )

    def table(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.table(table) for table in STAR_TABLES}
