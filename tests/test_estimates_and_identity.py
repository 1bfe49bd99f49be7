"""Test queries with no SQL equivalent: sketches and their error bounds, and iterative reports."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from clinicstar.plans.identity import match_pairs
from clinicstar.queries import insights, quality
from clinicstar.queries.catalog import QUERIES
from clinicstar.queries.sql import with_shared_ctes, statement_names
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql, sql_result, table


def read_shared_cte(name: str, data_dir: str) -> list[dict]:
    return run_sql(with_shared_ctes(f"FROM {name}"), data_dir)


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    values = defaultdict(list)
    for measure, source in (
        ("cost", "star_treatments"),
        ("visit_duration_minutes", "visits"),
    ):
        for row in read_shared_cte(source, medium_dir):
            for period in (row["appointment_month"], "all"):
                values[measure, period].append(float(row[measure]))
    estimates = collect_rows(insights.approx_percentiles(spark, medium_dir))
    assert len(estimates) == 3 * len(values)
    for measure, period, percentile, count, estimate in estimates:
        sorted_values = sorted(values[measure, period])
        min_rank = max(1, math.floor((percentile / 100 - 0.001) * count))
        max_rank = min(count, math.ceil((percentile / 100 + 0.001) * count + 1))
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        )


def test_approx_distinct_patients_are_within_tolerance(spark, medium_dir):
    patients = defaultdict(list)
    for row in read_shared_cte("star_treatments", medium_dir):
        for period in (row["appointment_month"], row["appointment_month"][:4], "all"):
            patients[row["treatment_type"], period].append(row["patient_id"])
    estimates = collect_rows(insights.approx_distinct_patients(spark, medium_dir))
    assert len(estimates) == len(patients)
    for treatment_type, period, count, estimate in estimates:
        exact = len(set(patients[treatment_type, period]))
        assert count == len(patients[treatment_type, period])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_heavy_keys_finds_all_heavy_hitters(spark, large_dir):
    counts = read_shared_cte(
        """(
        SELECT table_name, column_name, as_id, count(*) AS n,
            sum(n) OVER (PARTITION BY table_name, column_name) AS total
        FROM cells
        WHERE as_id IS NOT NULL AND table_name || '.' || column_name
            IN ('appointments.patient_id', 'appointments.doctor_id', 'treatments.appointment_id')
        GROUP BY table_name, column_name, as_id
        QUALIFY n >= 0.009 * total
        )""",
        large_dir,
    )
    allowed = {
        (c["table_name"], c["column_name"], c["as_id"], c["total"]): c["n"]
        for c in counts
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(quality.approx_heavy_keys(spark, large_dir))
    }
    required = {key for key, count in allowed.items() if count >= 0.01 * key[3]}
    assert required and required <= estimates.keys() <= allowed.keys()
    assert all(
        abs(estimate - allowed[key]) <= 0.001 * key[3]
        for key, estimate in estimates.items()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_identity_clusters_are_transitive_closure_of_match_pairs(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pairs = [
        tuple(pair.values())[:2] for pair in sql_result("patient_match_pairs", data_dir)
    ]
    patient_ids = [
        patient["patient_id"] for patient in sql_result("clean_patients", data_dir)
    ]
    master_ids = brute_force.lowest_connected(pairs, patient_ids)
    cluster_sizes = Counter(master_ids.values())
    assert max(cluster_sizes.values()) > 2
    expected = [
        (patient_id, master_id, cluster_sizes[master_id])
        for patient_id, master_id in master_ids.items()
    ]
    assert_same_rows(
        collect_rows(insights.patient_identity_clusters(spark, data_dir)), expected
    )


def test_tiled_matching_emits_each_pair_once_for_skewed_dob(spark, either_layout):
    dob = date(1900, 1, 1)
    names = ["Ann", "Ann", "Anna", "Hanna"] * 8
    rows = [(patient_id, dob, name) for patient_id, name in enumerate(names)]
    expected = [
        (left_id, right_id, dob, int(left_name != right_name))
        for left_id, _, left_name in rows
        for right_id, _, right_name in rows[left_id + 1 :]
        if brute_force.within_one_edit(left_name, right_name)
    ]
    patients = table(spark, "patient_id bigint, dob date, patient_name string", rows)
    assert_same_rows(collect_rows(match_pairs(patients, tile=3)), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_trimmed_cost_baseline_matches_exact_sigma_clipping(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    costs_by_type = defaultdict(list)
    for row in read_shared_cte("star_treatments", data_dir):
        costs_by_type[row["treatment_type"]].append(row["cost"])
    expected = []
    for treatment_type, costs in costs_by_type.items():
        inliers, iterations = brute_force.sigma_clip(costs)
        summary = map(float, (sum(inliers) / len(inliers), min(inliers), max(inliers)))
        expected.append(
            (
                treatment_type,
                len(inliers),
                len(costs) - len(inliers),
                iterations,
                *summary,
            )
        )
    assert_same_rows(
        collect_rows(insights.trimmed_cost_baseline(spark, data_dir)), expected
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - statement_names()))
def test_queries_handle_empty_feeds(spark, empty_dir, name):
    fixed_row_counts = {"audit_log_append": 2, "staged_constraint_violations": 13}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
