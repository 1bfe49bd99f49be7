"""Run the standard reports and post-load data quality checks against a stored star schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.frames import union_all
from clinicstar.plans import analytics, checks
from clinicstar.plans.star import VISIT_THRESHOLD
from clinicstar.schema import STAR_TABLES, Table
from clinicstar.sources.csv_tables import write_report
from clinicstar.sources.lake import Lake
from clinicstar.sources.tables import Tables


@dataclass(frozen=True)
class Report:
    """A report query and its input tables.

    For data quality checks, ``violations`` is the SQL aggregate expression that counts violations.
    """

    plan: Callable[..., DataFrame]
    inputs: Sequence[Table]
    violations: str = "NULL"

    def over(self, star: Tables) -> DataFrame:
        return self.plan(*(star[table.name] for table in self.inputs))


def build_standard_reports(visit_threshold: int = VISIT_THRESHOLD) -> dict[str, Report]:
    """Return the ten standard reports and three post-load checks, keyed by name."""
    patients, doctors, visits, facts = STAR_TABLES
    frequent_visits = partial(analytics.frequent_visits, threshold=visit_threshold)
    return {
        "most_common_treatments": Report(analytics.most_common_treatments, [facts]),
        "avg_visits_per_patient": Report(analytics.avg_visits_per_patient, [visits]),
        "monthly_appointments": Report(analytics.monthly_appointments, [visits]),
        "total_cost_per_patient": Report(
            analytics.total_cost_per_patient, [patients, visits]
        ),
        "avg_duration_by_type": Report(analytics.avg_duration_by_type, [facts]),
        "overlapping_appointments": Report(
            analytics.overlapping_appointments, [patients, visits]
        ),
        "frequent_visits": Report(frequent_visits, [visits]),
        "treatments_per_doctor": Report(
            analytics.treatments_per_doctor, [doctors, visits, facts]
        ),
        "cost_outliers": Report(analytics.cost_outliers, [facts]),
        "signup_cohorts": Report(analytics.signup_cohorts, [patients, visits, facts]),
        "dq_orphan_treatments": Report(
            checks.orphan_treatment_count, [facts, visits], "sum(orphan_treatments)"
        ),
        "dq_duplicate_appointments": Report(
            checks.duplicate_appointments, [visits], "count(*)"
        ),
        "dq_invalid_durations": Report(
            checks.invalid_duration_count, [visits], "sum(invalid_duration_count)"
        ),
    }


def run_reports(
    star: Tables, lake: Lake, visit_threshold: int = VISIT_THRESHOLD
) -> DataFrame:
    """Write every standard report and check as CSV, and return one summary row per written output.

    ``violations`` is null for reports that are not checks. Violations do not fail the job.
    """

    def run_report(name: str, report: Report) -> DataFrame:
        return write_report(report.over(star), lake.report(name)).agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            expr(report.violations).cast("bigint").alias("violations"),
        )

    spark = star[STAR_TABLES[0].name].sparkSession
    steps = [
        partial(run_report, *item)
        for item in build_standard_reports(visit_threshold).items()
    ]
    return union_all(run_concurrently(spark, steps))
