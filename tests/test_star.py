"""Star schema business rules, each tested on a few synthetic rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from clinicstar.plans import checks
from clinicstar.plans.cleaning import MissingColumnsError, clean
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.metrics import business_metrics, run_counters
from clinicstar.plans.profiling import input_profile
from clinicstar.plans.star import Star, treatment_totals
from clinicstar.plans.utilisation import double_bookings
from clinicstar.queries.catalog import QUERIES
from clinicstar.schema import (
    APPOINTMENTS,
    FACT_TREATMENT,
    PATIENTS,
    STAR_TABLES,
    TREATMENTS,
)
from clinicstar.sources.gold import conform_to_schema
from clinicstar.sources.tables import read_feeds
from tests.support import assert_same_rows, raw_feed, collect_rows, table

ANN = ("1", "ann lee", "1980-05-06", "f")


def make_visit(
    visit_id: int,
    start: str = "09:00",
    end: str = "10:00",
    patient: int = 1,
    month: int = 1,
):
    day = f"2025-{month:02d}-10"
    return str(visit_id), str(patient), "5", f"{day} {start}", f"{day} {end}"


def treatment(
    treatment_id: int, appointment_id: int, cost: str, duration_minutes: str = "10"
):
    return str(treatment_id), str(appointment_id), "Scan", duration_minutes, cost


@pytest.fixture
def star_of(spark):
    def build_star(patients=(ANN,), appointments=(), treatments=(), **options) -> Star:
        rows_by_feed = {
            PATIENTS: patients,
            APPOINTMENTS: appointments,
            TREATMENTS: treatments,
        }
        feeds = {
            feed.name: raw_feed(spark, feed, rows)
            for feed, rows in rows_by_feed.items()
        }
        return Star(CleanFeeds(feeds), **options)

    return build_star


def test_deduplication_keeps_first_valid_row_per_id(star_of):
    patients = [
        ("1", " \t", "1980-05-06", "f"),
        ("1.2", "a", *ANN[2:]),
        ("1.7", "b", *ANN[2:]),
    ]
    feeds = star_of(patients).feeds
    assert collect_rows(feeds.patients, "patient_id", "patient_name") == [(1, "A")]
    counters = run_counters(feeds).first()
    assert (counters.invalid_records, counters.duplicates_removed) == (1, 1)


def test_cleaning_accepts_zero_cost_and_rejects_negative_or_infinite_cost(spark):
    rows = [treatment(n, 1, cost) for n, cost in enumerate(["0", "-0.001", "inf"])]
    assert collect_rows(
        clean(raw_feed(spark, TREATMENTS, rows), TREATMENTS), "treatment_id"
    ) == [(0,)]


def test_missing_columns_are_reported_in_profile_and_fail_cleaning(spark):
    raw_df = (
        raw_feed(spark, PATIENTS, [ANN, ANN])
        .drop("dob")
        .withColumnRenamed("gender", "Gender")
    )
    assert collect_rows(input_profile({"patients": raw_df})) == [
        ("patients", 2, "dob,gender", 0, 1)
    ]
    with pytest.raises(MissingColumnsError, match="patients lacks dob, gender"):
        clean(raw_df, PATIENTS)


def test_appointment_and_treatments_are_dropped_when_first_duplicate_is_orphaned(
    star_of,
):
    star = star_of(
        appointments=[make_visit(1, patient=9), make_visit(1)],
        treatments=[treatment(1, 1, "5"), treatment(2, 8, "5")],
    )
    assert star.dim_appointment.isEmpty() and star.dim_doctor.isEmpty()
    assert collect_rows(run_counters(star.feeds)) == [(5, 4, 1, 0, 1, 1, 1, 1)]


def test_treatments_are_aggregated_by_appointment(spark):
    rows = [
        (1, 101, 100.0, 10),
        (1, 102, 200.0, 20),
        (2, 103, 300.0, 30),
        (None, 104, 1.0, 1),
    ]
    schema = "appointment_id bigint, treatment_id bigint, cost double, duration_minutes bigint"
    totals = collect_rows(treatment_totals(table(spark, schema, rows)))
    assert sorted(totals) == [(1, 300, 150, 2, 30), (2, 300, 300, 1, 30)]


def test_overlap_flag_checks_previous_visit_and_double_bookings_check_all_earlier(
    star_of,
):
    times = [
        ("09:00", "12:00"),
        ("09:30", "10:00"),
        ("10:30", "11:00"),
        *[("12:00", "13:00")] * 2,
    ]
    star = star_of(
        appointments=[make_visit(n, *interval) for n, interval in enumerate(times)]
    )
    flags = sorted(collect_rows(star.dim_appointment, "appointment_id", "has_overlap"))
    assert [flag for _, flag in flags] == [False, True, False, False, True]
    counts = collect_rows(
        double_bookings(star.feeds.visits), "appointment_id", "patient_open_visits"
    )
    assert [count for _, count in sorted(counts)] == [0, 1, 1, 0, 1]


@pytest.mark.parametrize(("threshold", "frequent"), [(3, {2}), (2, {1, 2})])
def test_frequent_visitors_exceed_the_threshold_within_one_month(
    star_of, threshold, frequent
):
    visits = [(1, 1)] * 3 + [(2, 1)] * 4 + [(3, 1), (3, 2)] * 2
    star = star_of(
        [(str(n), *ANN[1:]) for n in range(1, 5)],
        [
            make_visit(n, patient=patient, month=month)
            for n, (patient, month) in enumerate(visits)
        ],
        visit_threshold=threshold,
    )
    flags = dict(collect_rows(star.dim_patient, "patient_id", "is_frequent_visitor"))
    assert flags == {patient: patient in frequent for patient in range(1, 5)}


def test_cost_threshold_is_computed_after_orphan_removal(star_of):
    treatments = [treatment(n, 1, f"{n}00", f"{n}0") for n in (1, 2, 3)] + [
        treatment(4, 8, "900")
    ]
    load_time = datetime(2026, 3, 8, 2, 30)
    star = star_of(
        appointments=[make_visit(1)], treatments=treatments, load_time=load_time
    )
    flags = collect_rows(
        star.fact_treatment, "treatment_id", "is_high_cost_outlier", "load_timestamp"
    )
    assert_same_rows(
        flags, [(1, False, load_time), (2, False, load_time), (3, True, load_time)]
    )
    assert business_metrics(star).first() == pytest.approx(
        (200, 60, 8.1650, 298), abs=1e-4
    )


def test_gold_matches_columns_by_name_and_downcasts_measures(spark):
    schema = "COST decimal(28,9), extra int, Treatment_Id int, duration_minutes double"
    df = table(spark, schema, [(Decimal("1.005"), 0, 1, 99999999.995)])
    expected = (1, None, None, None, Decimal("1.01"), None, None)
    assert collect_rows(conform_to_schema(df, FACT_TREATMENT)) == [expected]


def test_star_tables_match_declared_schema_and_satisfy_constraints(spark, odd_dir):
    tables = Star(CleanFeeds(read_feeds(spark, odd_dir))).tables()
    for table_def in STAR_TABLES:
        assert tables[table_def.name].dtypes == [
            (f.name, f.exact_type) for f in table_def.fields
        ]
    assert (
        collect_rows(checks.constraint_violations(tables), "violations") == [(0,)] * 13
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("most_common_treatments", "treatment_count", True),
        ("monthly_appointments", "appointment_month", False),
        ("total_cost_per_patient", "total_cost", True),
        ("avg_duration_by_type", "avg_duration_minutes", True),
        ("frequent_visits", "monthly_visits", True),
        ("treatments_per_doctor", "total_treatments", True),
        ("cost_outliers", "cost", True),
        ("signup_cohorts", "signup_month", False),
    ],
)
def test_reports_are_sorted(spark, small_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, small_dir).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)
