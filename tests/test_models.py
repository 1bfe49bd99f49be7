"""Tests for the models, evaluated on held-out data."""

import random
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from clinicstar.models.cost import CostModel
from clinicstar.models.demand import daily_demand, forecast_demand
from clinicstar.models.frequent_visitors import (
    FrequentVisitorModel,
    build_visit_histories,
)
from clinicstar.models.linkage import link_patients
from clinicstar.models.segments import segment_patients
from clinicstar.queries import MID_2025, clean_feeds, predictions
from clinicstar.queries.sql import with_shared_ctes
from tests.support import assert_same_rows, collect_rows, run_sql, table


def read_shared_cte(name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql(with_shared_ctes(f"FROM {name}"), data_dir))


def test_cost_model_beats_treatment_type_mean_baseline(spark, medium_dir):
    treatments = read_shared_cte("star_treatments", medium_dir).astype({"cost": float})
    training = treatments[treatments.start_time < "2025-07-01"]
    scored = predictions.treatment_cost_model(spark, medium_dir).toPandas()
    assert sorted(scored.treatment_id) == sorted(
        treatments.drop(training.index).treatment_id
    )
    type_means = scored.treatment_type.map(
        training.groupby("treatment_type").cost.mean()
    )
    baseline_mae = (scored.cost - type_means.fillna(training.cost.mean())).abs().mean()
    assert (scored.cost - scored.predicted_cost).abs().mean() <= 0.85 * baseline_mae


def test_cost_model_is_robust_to_extreme_outlier(spark):
    schema = (
        "treatment_id int, treatment_type string, duration_minutes double, cost double"
    )
    rows = [(n, "Scan", float(n), 10.0 + 2 * n) for n in range(1, 60)] + [
        (0, "Scan", 1e9, 1e18)
    ]
    model = CostModel.fit(table(spark, schema, rows))
    holdout_df = table(
        spark, schema, [(1, " SCAN", 100.0, 0.0), (2, "Other", 5.0, 0.0)]
    )
    assert sorted(collect_rows(model.score(holdout_df), "predicted_cost")) == [
        (20.0,),
        (210.0,),
    ]
    untrained = CostModel.fit(holdout_df.limit(0))
    assert collect_rows(untrained.score(holdout_df), "predicted_cost") == [
        (0.0,),
        (0.0,),
    ]


def test_slope_shrinkage_decreases_with_treatment_type_sample_size(spark):
    schema = (
        "treatment_id int, treatment_type string, duration_minutes double, cost double"
    )
    rows = [(0, "usual", float(n % 100), 2.0 * (n % 100)) for n in range(3000)]
    rows += [
        (0, f"flat {size}", float(n), 50.0)
        for size in (11, 12, 13, 99)
        for n in range(size)
    ]
    slopes = dict(
        collect_rows(CostModel.fit(table(spark, schema, rows)).lines, "kind", "slope")
    )
    assert (
        1
        > slopes["flat 11"]
        > slopes["flat 12"]
        > slopes["flat 13"]
        > 0.5
        > slopes["flat 99"]
    )


def test_risk_scores_rank_future_frequent_visitors_first(spark, medium_dir, tmp_path):
    scored = predictions.frequent_visitor_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    visits = read_shared_cte("visits", medium_dir)
    is_prior = visits.start_time < "2025-07-01"
    future_visits = visits[~is_prior & (visits.start_time < "2026-01-01")]
    monthly_counts = future_visits.groupby(["patient_id", "appointment_month"]).size()
    frequent_ids = {patient for patient, _ in monthly_counts[monthly_counts > 3].index}
    prior_counts = visits[is_prior].patient_id.value_counts()
    expected = [
        (patient, count, patient in frequent_ids)
        for patient, count in prior_counts.items()
    ]
    assert_same_rows(scored.iloc[:, :3].itertuples(index=False, name=None), expected)

    positives = scored.became_frequent.sum()
    negatives = (~scored.became_frequent).sum()
    rank_sum = scored.risk_score.rank()[scored.became_frequent].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.72

    prior_visits = clean_feeds(spark, medium_dir).visits.where(
        "appointment_month < '2025-07'"
    )
    saved_model = FrequentVisitorModel.load(f"{tmp_path}/models/frequent_visitors")
    for model in (saved_model, FrequentVisitorModel.fit(prior_visits, MID_2025)):
        rescored = model.score(build_visit_histories(prior_visits, MID_2025))
        history_only_scores = dict(collect_rows(rescored, "patient_id", "risk_score"))
        assert np.allclose(
            scored.patient_id.map(history_only_scores), scored.risk_score
        )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    result = predictions.patient_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.c_[
        result.birth_year, np.log1p(result.visit_count), np.log1p(result.total_cost)
    ]
    features = (features - features.mean(0)) / features.std(0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (
        distances[np.arange(len(features)), result.segment].sum()
        <= 0.4 * (features**2).sum()
    )
    assert (distances.argmin(1) == result.segment).mean() >= 0.9


@pytest.mark.parametrize("kinds", [1, 2])
def test_patients_with_equal_features_share_a_segment(spark, kinds):
    rows = [(n % kinds, 0.1, 1980) for n in range(10)]
    usage_df = table(
        spark, "visit_count bigint, total_cost double, birth_year bigint", rows
    )
    assignments = set(
        collect_rows(segment_patients(usage_df), "visit_count", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


@pytest.mark.parametrize(("folder", "bound"), [("medium_dir", 1.0), ("large_dir", 0.8)])
def test_forecast_beats_trailing_mean_baseline(spark, request, folder, bound):
    data_dir = request.getfixturevalue(folder)
    treatments = read_shared_cte(
        "(SELECT treatment_type, start_time FROM star_treatments)", data_dir
    )
    day_offset = (treatments.start_time - pd.Timestamp("2025-12-01")).dt.days
    forecast = predictions.treatment_demand_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 28 * treatments[day_offset < 0].treatment_type.nunique()
    is_forecast = day_offset.between(0, 27) & treatments.treatment_type.isin(
        forecast.treatment_type
    )
    assert forecast.actual_count.sum() == is_forecast.sum()
    daily_means = (
        treatments[day_offset.between(-56, -1)].treatment_type.value_counts() / 56
    )
    baseline = forecast.treatment_type.map(daily_means)
    baseline_error = (forecast.actual_count - baseline.fillna(0)).abs().sum()
    assert (
        forecast.actual_count - forecast.forecast_count
    ).abs().sum() < bound * baseline_error


def test_forecast_has_no_future_data_leakage(spark, odd_dir):
    demand = daily_demand(clean_feeds(spark, odd_dir).treatments_with_visit)
    cutoff = date(2025, 12, 1)
    expected = collect_rows(forecast_demand(demand.where(col("day") < cutoff), cutoff))
    assert_same_rows(collect_rows(forecast_demand(demand, cutoff)), expected)
    assert all(count >= 0 for *_, count in expected)


def test_linkage_finds_injected_duplicates(spark):
    """Check precision and recall on synthetic patients duplicated with random field errors."""
    rng = random.Random(3)

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def add_typo(name: str) -> str:
        index = rng.randrange(len(name))
        return name[:index] + rng.choice(["", "x"]) + name[index + 1 :]

    first_names = [generate_word() for _ in range(40)]
    rows = [
        (
            patient_id,
            f"{rng.choice(first_names)} {generate_word()}",
            (
                date(1900, 1, 1)
                if patient_id >= 1400
                else date(1950, 1, 1) + timedelta(patient_id * 11)
            ),
            rng.choice("MF"),
        )
        for patient_id in range(2000)
    ]
    for patient_id, name, dob, gender in rows[:200]:
        noisy_name = rng.choice(
            [name, add_typo(name), add_typo(name), add_typo(add_typo(name))]
        )
        noisy_dob = dob.replace(day=dob.day % 28 + 1) if rng.random() < 0.2 else dob
        rows.append(
            (
                patient_id + 5000,
                noisy_name,
                noisy_dob,
                rng.choice([gender] * 6 + ["F", None]),
            )
        )
    schema = "patient_id bigint, patient_name string, dob date, gender string"
    patients = table(spark, schema, rows)
    links = link_patients(patients).toPandas().sort_values("match_rank")
    assert list(links.match_rank) == list(range(1, len(links) + 1))
    assert links.match_probability.is_monotonic_decreasing
    matches = links[links.match_probability > 0.5]
    is_true_match = matches.patient_id_b == matches.patient_id_a + 5000
    assert is_true_match.mean() >= 0.95 and is_true_match.sum() >= 0.9 * 200
    assert (
        matches.name_agreement.ne("equal") & matches.dob_agreement.ne("equal")
    ).any()


@pytest.mark.parametrize("strangers_per_date", [1, 100])
def test_linkage_finds_duplicates_that_differ_in_every_field(spark, strangers_per_date):
    """Check that fuzzy duplicates are found among unrelated patients. All data is synthetic."""
    rng = random.Random(5)

    def generate_name() -> str:
        return " ".join(
            "".join(rng.sample(string.ascii_lowercase, 7)) for _ in range(2)
        )

    dates = [date(1950 + offset, 3, 14) for offset in range(20)]
    rows = [
        (patient_id, generate_name(), dob, "F") for patient_id, dob in enumerate(dates)
    ]
    for patient_id, name, dob, _ in rows[:]:
        transposed_name = name[1] + name[0] + name[2:]
        rows.append((100 + patient_id, transposed_name, dob.replace(day=15), "M"))
        rows.append((200 + patient_id, f"é{name[1:-1]}é", dob, None))
    rows += [(300, *rows[0][1:]), (301, *rows[0][1:])]
    rows += [
        (1000 + n, generate_name(), dob, "M")
        for n, dob in enumerate(dates * strangers_per_date)
    ]
    patients = table(
        spark, "patient_id long, patient_name string, dob date, gender string", rows
    )
    links = collect_rows(
        link_patients(patients), "patient_id_a", "patient_id_b", "records_a"
    )
    injected_pairs = [
        (n, n + offset, 1 if n else 3) for n in range(20) for offset in (100, 200)
    ]
    known_patient_links = [pair for pair in links if pair[1] < 1000]
    assert_same_rows(known_patient_links, [*injected_pairs, (0, 300, 1), (0, 301, 1)])
    assert len(links) - len(known_patient_links) <= strangers_per_date / 10


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (predictions.treatment_cost_model, "predicted_cost"),
        (predictions.frequent_visitor_model, "risk_score"),
        (predictions.patient_segments, "segment"),
        (predictions.probabilistic_patient_linkage, "match_probability"),
    ],
)
def test_scores_are_finite_for_edge_case_feeds(spark, odd_dir, query, score):
    scores = query(spark, odd_dir).select(score).toPandas()[score]
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()
