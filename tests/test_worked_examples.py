"""Check reports on a small synthetic clinic dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from clinicstar.jobs.backfill import select_backfill_visits
from clinicstar.plans.plausibility import repeated_charges
from clinicstar.queries import clean_feeds
from clinicstar.queries.catalog import QUERIES
from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS
from tests.support import assert_same_rows, collect_rows, table


def parse_timestamp(value: str) -> datetime:
    return datetime.fromisoformat(f"2025-{value}")


JAN, MAR = "2025-01", "2025-03"

# The last field of each row is its arrival timestamp (received_at).
FEEDS = {
    PATIENTS: [
        ("1", "ann lee", "1985-01-15", "f", "01-01"),
        ("2", "bo", "2000-02-29", None, "01-01"),
        ("3", "cy", "1985-01-02", "m", "01-01"),
        ("4", "di", "1900-01-01", "F", "02-05"),
        ("1.0", " ANN LEE ", "1985-01-15", "female", "01-05"),
        ("1", "ann li", "1985-01-15", "f", "01-10"),
        ("1", "ann lee", "1985-01-15", "f", "01-20"),
        ("x", "NULL", "soon", "m", "01-01"),
    ],
    APPOINTMENTS: [
        ("1", "1", "5", "2025-01-14 22:00", "2025-01-15 02:00", "01-15"),
        ("2", "1", "5", "2025-01-14 23:00", "2025-01-15 01:00", "01-15"),
        ("3", "1", "6", "2025-01-15 02:00", "2025-01-15 03:00", "01-15"),
        ("4", "1", "5", "2025-01-20 03:00", "2025-01-20 04:00", "02-01 12:00"),
        ("5", "1", "6", "2025-03-01 10:00", "2025-03-01 10:30", "03-02"),
        ("6", "2", "5", "2025-03-01 10:30", "2025-03-01 11:00", "03-02"),
        ("7", "4", "6", "2025-01-20 03:30", "2025-01-20 04:30", "01-21"),
        ("8", "9", "7", "2025-01-20 09:00", "2025-01-20 10:00", "01-21"),
    ],
    TREATMENTS: [
        ("1", "1", "Scan", "10", "100", "01-15"),
        ("2", "1", "Scan", "10", "100", "01-15"),
        ("3", "2", "Lab", "20", "30", "01-15"),
        ("4", "5", "Lab", "40", "50", "03-02"),
        ("5", "6", "Scan", "25", "50", "03-01"),
        ("6", "7", "Scan", "15", "400", "01-21"),
        ("7", "8", "Lab", "5", "7", "01-21"),
        ("8", "99", "Lab", "5", "9", "01-21"),
        ("1", "1", "Scan", "10", "100.0", "03-02"),
        ("9", "1", "Lab", "5", "-3", "03-02"),
        ("10", "1", "Lab", "5", "$5", "03-02"),
    ],
}

EXPECTED = {
    "most_common_treatments": [("Scan", 4), ("Lab", 2)],
    # Cy has no visits and is excluded from the average.
    "avg_visits_per_patient": [(7 / 3,)],
    "monthly_appointments": [(JAN, 5), (MAR, 2)],
    "total_cost_per_patient": [
        (4, "Di", 400.0),
        (1, "Ann Lee", 280.0),
        (2, "Bo", 50.0),
    ],
    "avg_duration_by_type": [("Lab", 30.0), ("Scan", 15.0)],
    "overlapping_appointments": [
        (
            1,
            "Ann Lee",
            2,
            parse_timestamp("01-14 23:00"),
            parse_timestamp("01-15 01:00"),
        )
    ],
    "frequent_visits": [(1, JAN, 4)],
    "treatments_per_doctor": [(5, "Doctor 5", 4), (6, "Doctor 6", 2)],
    # The 99th percentile of 30, 50, 50, 100, 100 and 400 is 385.
    "cost_outliers": [(6, 7, "Scan", 15.0, 400.0, True)],
    "signup_cohorts": [
        ("1900-01", 1, 1, 1.0),
        ("1985-01", 2, 4, 2.0),
        ("2000-02", 1, 1, 1.0),
    ],
    # Ann has two treatments of each type; ties are broken in ascending code point order.
    "patient_summary": [
        (
            1,
            5,
            2,
            parse_timestamp("01-14 22:00"),
            parse_timestamp("03-01 10:00"),
            4,
            280.0,
            0,
            "Lab",
        ),
        (
            2,
            1,
            1,
            parse_timestamp("03-01 10:30"),
            parse_timestamp("03-01 10:30"),
            1,
            50.0,
            0,
            "Scan",
        ),
        (3, 0, 0, None, None, 0, 0.0, 0, None),
        (
            4,
            1,
            1,
            parse_timestamp("01-20 03:30"),
            parse_timestamp("01-20 03:30"),
            1,
            400.0,
            1,
            "Scan",
        ),
    ],
    # Visit 2 is contained in visit 1, so its two hours add to booked time but not to busy time.
    "doctor_monthly_workload": [
        (5, JAN, 3, 1, 420.0, 300.0, 3, 230.0),
        (5, MAR, 1, 1, 30.0, 30.0, 1, 50.0),
        (6, JAN, 2, 2, 120.0, 120.0, 1, 400.0),
        (6, MAR, 1, 1, 30.0, 30.0, 1, 50.0),
    ],
    # The peak on 15 January is at 00:00. The two March visits are adjacent and do not overlap.
    "daily_peak_visits": [
        (date(2025, 1, 14), 2, 2, parse_timestamp("01-14 23:00")),
        (date(2025, 1, 15), 1, 2, parse_timestamp("01-15 00:00")),
        (date(2025, 1, 20), 2, 2, parse_timestamp("01-20 03:30")),
        (date(2025, 3, 1), 2, 1, parse_timestamp("03-01 10:00")),
    ],
    "first_visit_retention": [
        (JAN, 0, 2, 2, 1.0),
        (JAN, 2, 1, 2, 0.5),
        (MAR, 0, 1, 1, 1.0),
    ],
    # The gaps between Ann's visits are 0, 1 hour, 5 days and 40 days.
    "return_visit_rate": [(5, 4, 2, 0.5, 1 / 48), (6, 3, 1, 1 / 3, 5.0)],
    # Ann's first two visits start the day before her 40th birthday.
    "treatment_mix_by_age_gender": [
        (20, None, "Scan", 1, 50.0, 1.0),
        (30, "F", "Lab", 1, 30.0, 1 / 3),
        (30, "F", "Scan", 2, 200.0, 2 / 3),
        (40, "F", "Lab", 1, 50.0, 1.0),
        (120, "F", "Scan", 1, 400.0, 1.0),
    ],
    "top_cost_patients": [
        (JAN, 1, 4, 400.0, 400 / 630),
        (JAN, 2, 1, 230.0, 230 / 630),
        (MAR, 1, 1, 50.0, 0.5),
        (MAR, 2, 2, 50.0, 0.5),
    ],
    "cost_by_month_and_type": [
        ("month_type", JAN, "Lab", 1, 1, 30.0, 30.0),
        ("month_type", JAN, "Scan", 3, 2, 600.0, 200.0),
        ("month_type", MAR, "Lab", 1, 1, 50.0, 50.0),
        ("month_type", MAR, "Scan", 1, 1, 50.0, 50.0),
        ("month", JAN, None, 4, 2, 630.0, 157.5),
        ("month", MAR, None, 2, 2, 100.0, 50.0),
        ("type", None, "Lab", 2, 1, 80.0, 40.0),
        ("type", None, "Scan", 4, 3, 650.0, 162.5),
        ("total", None, None, 6, 3, 730.0, 730 / 6),
    ],
    "cost_reconciliation": [
        (JAN, 6, 0, 646.0, 0.0, 0.0, 9.0, 7.0, 630.0),
        (MAR, 5, 1, 197.0, -3.0, 100.0, 0.0, 0.0, 100.0),
    ],
    # Treatment 6 arrives with its appointment but is pending until the patient record arrives.
    "late_parent_recovery": [
        ("appointments", 7, parse_timestamp("01-21"), parse_timestamp("02-05"), 360.0),
        ("appointments", 8, parse_timestamp("01-21"), None, None),
        ("treatments", 5, parse_timestamp("03-01"), parse_timestamp("03-02"), 24.0),
        ("treatments", 6, parse_timestamp("01-21"), parse_timestamp("02-05"), 360.0),
        ("treatments", 7, parse_timestamp("01-21"), None, None),
        ("treatments", 8, parse_timestamp("01-21"), None, None),
    ],
    # Formatting differences do not create a new version, but reverting to earlier values does.
    "patient_history": [
        (
            1,
            1,
            "Ann Lee",
            date(1985, 1, 15),
            "F",
            parse_timestamp("01-01"),
            parse_timestamp("01-10"),
            False,
        ),
        (
            1,
            2,
            "Ann Li",
            date(1985, 1, 15),
            "F",
            parse_timestamp("01-10"),
            parse_timestamp("01-20"),
            False,
        ),
        (1, 3, "Ann Lee", date(1985, 1, 15), "F", parse_timestamp("01-20"), None, True),
        (2, 1, "Bo", date(2000, 2, 29), None, parse_timestamp("01-01"), None, True),
        (3, 1, "Cy", date(1985, 1, 2), "M", parse_timestamp("01-01"), None, True),
        (4, 1, "Di", date(1900, 1, 1), "F", parse_timestamp("02-05"), None, True),
    ],
    "column_profile": [
        ("patients", "patient_id", 8, 0, 1, 4),
        ("patients", "patient_name", 8, 1, 0, 6),
        ("patients", "dob", 8, 0, 1, 4),
        ("patients", "gender", 8, 1, 0, 4),
        ("appointments", "appointment_id", 8, 0, 0, 8),
        ("appointments", "patient_id", 8, 0, 0, 4),
        ("appointments", "doctor_id", 8, 0, 0, 3),
        ("appointments", "start_time", 8, 0, 0, 8),
        ("appointments", "end_time", 8, 0, 0, 8),
        ("treatments", "treatment_id", 11, 0, 0, 10),
        ("treatments", "appointment_id", 11, 0, 0, 7),
        ("treatments", "treatment_type", 11, 0, 0, 2),
        ("treatments", "duration_minutes", 11, 0, 0, 6),
        ("treatments", "cost", 11, 0, 1, 7),
    ],
    "dedup_keep_first": [("patients", 1, 1, 3, 1), ("treatments", 1, 1, 1, 0)],
    # Visit 4 arrives 12 hours after January ends; visit 7's patient record arrives 4 days after.
    "month_completeness": [
        (JAN, 0, 3, 5, 0.6),
        (JAN, 1, 4, 5, 0.8),
        *((JAN, days, 5, 5, 1.0) for days in (7, 14, 30)),
        *((MAR, days, 2, 2, 1.0) for days in (0, 1, 7, 14, 30)),
    ],
    "implausible_visits": [
        (5, 1, "treatment_outlasts_visit"),
        (7, 4, "implausible_age"),
    ],
    "repeated_charges": [(1, "Scan", 10.0, 100.0, 1, 1, 100.0, 2, False)],
}


@pytest.fixture(scope="module")
def clinic_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("clinic")
    for feed, rows in FEEDS.items():
        raw_rows = [
            (seq, *fields, parse_timestamp(received_at))
            for seq, (*fields, received_at) in enumerate(rows, 1)
        ]
        table(spark, feed.raw_schema, raw_rows).write.parquet(
            f"{data_dir}/{feed.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, clinic_dir, name):
    result_df = QUERIES[name](spark, clinic_dir).drop("load_timestamp")
    assert_same_rows(collect_rows(result_df), EXPECTED[name])


def test_duplicate_charge_check_flags_placeholder_appointments(spark):
    visit_ids = [1, 1, 2, 3, 4, *[999] * 50]
    schema = (
        "row_seq int, treatment_id int, appointment_id int, treatment_type string,"
        " duration_minutes int, cost int"
    )
    charges_df = table(
        spark, schema, [(n, n, id_, "Scan", 5, 9) for n, id_ in enumerate(visit_ids)]
    )
    actual = collect_rows(
        repeated_charges(charges_df), "appointment_id", "repeat_count", "is_stand_in"
    )
    assert sorted(actual) == [(1, 1, False), (999, 49, True)]


def test_backfill_selects_only_target_months_and_previous_visit_per_patient(
    spark, clinic_dir
):
    backfill_df = select_backfill_visits(clean_feeds(spark, clinic_dir).visits, [MAR])
    assert sorted(collect_rows(backfill_df, "appointment_id")) == [(4,), (5,), (6,)]
