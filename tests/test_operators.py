"""Tests for generic operators against brute-force results, with and without skew handling."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from clinicstar.operators.components import connected_components
from clinicstar.operators.dedup import keep_first, keep_last, top_k_per_group
from clinicstar.operators.diff import classify_changes
from clinicstar.operators.episodes import number_episodes
from clinicstar.operators.percentiles import exact_percentile, exact_percentile_by
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.similarity import one_edit_links, one_edit_pairs
from clinicstar.operators.skew import lookup
from clinicstar.operators.trimming import trim_bounds
from clinicstar.schema import AMOUNT
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, settings, table


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, either_layout, chance, how):
    keys = [chance.choice([1, 1, 1, 2, 2, None, index]) for index in range(80)]
    df = table(spark, "id bigint, key bigint", enumerate(keys))
    lookup_df = table(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (9, "c"), (None, "d")]
    )
    expected_df = df.join(lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(lookup(df, lookup_df, ["key"], how)), collect_rows(expected_df)
    )


def test_lookup_rejects_join_types_unsafe_for_replication(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_layout, chance, keys, descending):
    rows = [
        (
            chance.choice([1, 1, None, seq]),
            seq,
            chance.choice([None, None, None, seq % 7]),
        )
        for seq in range(90)
    ]
    aggregates = {
        "count": Earlier.count(),
        "total": Earlier.total("value"),
        "highest": Earlier.highest("value"),
        "nearest": Earlier.nearest("value"),
    }
    expected, values_by_key = [], {}
    for key, seq, value in reversed(rows) if descending else rows:
        preceding = values_by_key.setdefault(key if keys else "all", [])
        non_null = [v for v in preceding if v is not None]
        stats = (
            len(preceding),
            sum(non_null),
            max(non_null, default=None),
            (non_null or [None])[-1],
        )
        expected.append((key, seq, value, *stats))
        preceding.append(value)
    df = table(
        spark, "key bigint, at bigint, value bigint", chance.sample(rows, len(rows))
    )
    result = running(df, keys, ["at"], aggregates, descending=descending)
    assert_same_rows(collect_rows(result), expected)


def test_keep_first_and_keep_last_deduplicate_by_order_column(spark):
    df = table(
        spark, "id int, seq int, name string", [(1, 5, "b"), (1, 2, None), (2, 9, "c")]
    )
    assert_same_rows(
        collect_rows(keep_first(df, ["id"], "seq")), [(1, 2, None), (2, 9, "c")]
    )
    assert_same_rows(
        collect_rows(keep_last(df, ["id"], "seq")), [(1, 5, "b"), (2, 9, "c")]
    )


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_per_group(spark, threshold):
    df = spark.range(100).withColumn("key", expr("id % 2"))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = collect_rows(top_k_per_group(df, ["key"], [desc("id")], 2, "place"))
    assert_same_rows(top_rows, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


DISTRIBUTIONS = {
    "one": ["5"],
    "three": ["100", "200", "300"],
    "flat": ["62.5"] * 50 + ["900"],
    "signed": [str(n * 7 % 23 - 11) for n in range(101)],
    "crowded": ["0", "9e18", *(f"1000000000000.{n * n:09d}" for n in range(200))],
}


@pytest.mark.parametrize("percent", [0, 50, 99, 100])
@pytest.mark.parametrize("spread", DISTRIBUTIONS)
def test_exact_percentile(spark, spread, percent):
    values = [Decimal(text) for text in DISTRIBUTIONS[spread]]
    df = table(spark, f"value {AMOUNT}", [(value,) for value in [*values, None]])
    result = exact_percentile(df, "value", percent)
    assert result.value == pytest.approx(
        np.percentile(np.array(values, float), percent)
    )
    assert (result.lower, result.upper) == brute_force.percentile_neighbours(
        values, percent
    )


def test_exact_percentile_handles_weights_and_empty_input(spark):
    counts_df = table(spark, "value double, n bigint", [(1.0, 3), (2.0, 1), (4.0, 4)])
    assert exact_percentile(counts_df, "value", 50, weight="n") == (3.0, 2.0, 4.0)
    assert exact_percentile(counts_df.limit(0), "value", 50) is None


@pytest.mark.parametrize("percent", [50, 99])
def test_exact_percentile_by_group(spark, either_layout, percent):
    groups = {
        name: [Decimal(text) for text in texts] for name, texts in DISTRIBUTIONS.items()
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result = exact_percentile_by(
        table(spark, f"g string, v {AMOUNT}", rows), ["g"], "v", percent
    )
    expected = [
        (
            name,
            float(np.percentile(np.array(values, float), percent)),
            *brute_force.percentile_neighbours(values, percent),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(result), expected)


def test_number_episodes(spark, either_layout, chance):
    duration = timedelta(days=3)
    first_day = datetime(2025, 3, 1)
    events = [
        (
            chance.choice([1, 1, 1, 2, seq]),
            first_day + timedelta(chance.randrange(60)),
            seq,
        )
        for seq in range(150)
    ]
    expected, starts_by_key = [], {}
    for key, start, seq in sorted(events):
        episode_starts = starts_by_key.setdefault(key, [start])
        if start >= episode_starts[-1] + duration:
            episode_starts.append(start)
        expected.append((key, start, seq, len(episode_starts)))
    df = table(spark, "key bigint, start_time timestamp_ntz, tie bigint", events)
    assert_same_rows(
        collect_rows(number_episodes(df, "key", "tie", duration)), expected
    )


def test_one_edit_pairs(spark, either_layout, chance):
    texts = {"".join(chance.choices("ab𠮷", k=chance.randrange(7))) for _ in range(250)}
    long_text = "".join(chance.choices("abc", k=1030))
    for i in (0, 255, 256, 257, 700, 1029):
        texts |= {
            long_text,
            long_text[:i] + long_text[i + 1 :],
            long_text[:i] + "x" + long_text[i + 1 :],
        }
    rows = [(index, text, len(text) > 3) for index, text in enumerate(sorted(texts))]
    expected = [
        (id_a, id_b)
        for id_a, text_a, group_a in rows
        for id_b, text_b, group_b in rows[id_a + 1 :]
        if group_a == group_b and brute_force.within_one_edit(text_a, text_b)
    ]
    df = table(spark, "n bigint, text string, is_long boolean", rows)
    assert_same_rows(
        collect_rows(one_edit_pairs(df, "n", "text", ["is_long"])), expected
    )
    links = collect_rows(one_edit_links(df, "n", "text", ["is_long"]))
    assert brute_force.lowest_connected(links) == brute_force.lowest_connected(expected)


def test_one_edit_links_connects_clique_members_to_min_id(spark):
    df = table(
        spark, "n bigint, text string", [(n, f"a{chr(0x4E00 + n)}") for n in range(500)]
    )
    assert sorted(collect_rows(one_edit_links(df, "n", "text"))) == [
        (0, n) for n in range(1, 500)
    ]


def test_connected_components_on_path_star_and_random_graphs(
    spark, either_layout, chance
):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1060)]
    edges += [(chance.randrange(-90, -45), chance.randrange(-45, 0)) for _ in range(45)]
    labels = collect_rows(
        connected_components(table(spark, "a bigint, b bigint", edges))
    )
    min_nodes = {component: node for node, component in sorted(labels, reverse=True)}
    actual = [(node, min_nodes[component]) for node, component in labels]
    assert_same_rows(actual, brute_force.lowest_connected(edges).items())


@pytest.mark.parametrize("tail_size", [1, 1000])
def test_trim_bounds_matches_sigma_clipping(spark, chance, tail_size):
    groups = {
        "exactly three deviations": ["62.53"] * 9 + ["735.84"],
        "just over": ["62.53"] * 10 + ["735.84"],
        "single": ["0"],
        "vast": ["9999999999999999999.999999998"] * 30
        + ["9999999999999999999.999999999"],
        "both sides": [f"{chance.gauss(0, 1) ** 5:.9f}" for _ in range(300)],
        "long tail": [f"{chance.lognormvariate(15, 2):.2f}" for _ in range(400)],
    }
    counts = Counter(
        (name, Decimal(text)) for name, texts in groups.items() for text in texts
    )
    rows = [(*key, count) for key, count in counts.items()]
    df = table(spark, f"group string, value {AMOUNT}, count bigint", rows)
    bounds = collect_rows(trim_bounds(df, tail_size=tail_size))
    assert len(bounds) == len(groups)
    for name, low, high, steps in bounds:
        values = [Decimal(text) for text in groups[name]]
        assert (
            [v for v in values if low <= v <= high],
            steps,
        ) == brute_force.sigma_clip(values), name


def test_classifies_inserts_updates_and_deletes(spark):
    schema = "id int, b string, a int, at int"
    old_df = table(spark, schema, [(1, None, 1, 0), (2, "x", 1, 0), (3, None, None, 0)])
    new_df = table(
        spark, schema, [(1, None, 1, 9), (2, None, 2, 9), (4, None, None, 9)]
    )
    expected = [(2, "updated", "a,b"), (3, "deleted", None), (4, "inserted", None)]
    assert_same_rows(
        collect_rows(classify_changes(old_df, new_df, "id", ignore=["at"])), expected
    )
