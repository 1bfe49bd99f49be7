"""Test source mixing against hand-computed targets and a sort-based reference sample."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from clinicstar.llm.mixing import cyclic_weights, mix_sources, plan_mix
from clinicstar.llm.queries import source_mix
from clinicstar.llm.support.learning import hash_uniform
from tests.llm.corpus import (
    capture_plan,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows, table

SCHEMA = "doc_id long, text string, source string"


def make_weights(spark, **weights: float):
    return table(spark, "source string, weight double", weights.items())


def test_weights_are_assigned_round_robin_in_code_point_order(spark, either_size):
    names = [
        "B",
        "a",
        "s10",
        "s2",
        *(f"t{i}" for i in range(10, 30)),
        "é",
        "￿",
        "😀",
        None,
    ]
    docs = table(spark, SCHEMA, [(0, "", name) for name in reversed(names * 2)])
    expected = [(name, 1 + rank % 3) for rank, name in enumerate(names)]
    assert_same_rows(collect_rows(cyclic_weights(docs, (1, 2, 3))), expected)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # With a 1,000-word budget, a is capped first. Its excess pushes b from 250 past its cap of 270.
    sizes = {"a": 10, "b": 90, "c": 400, "d": 500}
    docs = table(
        spark, SCHEMA, [(0, "w " * size, name) for name, size in sizes.items()]
    )
    plan = plan_mix(docs, make_weights(spark, a=1, b=1, c=1.5, d=0.5))
    expected = [("a", 30.0, 3), ("b", 270.0, 3), ("c", 525.0, 1), ("d", 175.0, 0)]
    assert_same_rows(collect_rows(plan, "source", "target", "copies"), expected)


def test_sample_is_a_prefix_of_the_pareto_ranking(spark, either_size):
    rng = random.Random(0)
    rows = [(i, "w " * rng.randint(1, 60), "aab"[i % 3]) for i in range(1_500)]
    plan = plan_mix(table(spark, SCHEMA, rows), make_weights(spark, a=1, b=3), seed=4)
    plan_rows = plan.withColumn("u", hash_uniform(lit(4), "doc_id", "text")).collect()
    for source in "ab":
        source_rows = [row for row in plan_rows if row.source == source]
        full_copies, remaining = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            remaining
        )
        assert (
            len({round(row.inclusion / math.log1p(row.size), 9) for row in source_rows})
            == 1
        )
        for row in sorted(
            source_rows, key=lambda r: r.u / (1 - r.u) * (1 - r.inclusion) / r.inclusion
        ):
            assert row.copies == full_copies + (row.size / 2 <= remaining)
            remaining -= row.size


def test_documents_are_sampled_in_proportion_to_priority(spark):
    docs = spark.range(9_000).selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
    mixed = mix_sources(
        docs, make_weights(spark, a=1), budget=0.2, priority=col("doc_id") % 3
    )
    sample_counts = Counter(doc_id % 3 for (doc_id,) in collect_rows(mixed, "doc_id"))
    assert sample_counts.total() == 1_800
    assert [sample_counts[priority] for priority in range(3)] == pytest.approx(
        [0, 600, 1_200], rel=0.1
    )


def test_mixing_handles_edge_cases(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c\xa0d\x0be", None),
        (2, None, None),
    ]
    rows += [(3, "", "blank"), (4, "w " * 200_000, "unweighed")]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "Size", "own", "quota", "origin", "weight"
    )
    weights = table(
        spark, "source string, weight double", [(None, 1.0), ("blank", 1.0)]
    )
    actual = collect_rows(
        plan_mix(docs, weights), "doc_id", "size", "source_size", "target", "copies"
    )
    expected = [
        (1, 2, 6, 18.0, 3),
        (1, 2, 6, 18.0, 3),
        (None, 2, 6, 18.0, 3),
        (2, 0, 6, 18.0, 0),
    ]
    assert_same_rows(
        actual, [*expected, (3, 0, 0, 0.0, 0), (4, 200_000, 200_000, 0.0, 0)]
    )
    copies = collect_rows(mix_sources(docs, weights), "doc_id", "copy", "own")
    assert_same_rows(
        copies, [(i, copy, "mine") for i in (1, 1, None) for copy in (1, 2, 3)]
    )
    assert mix_sources(docs.limit(0), cyclic_weights(docs.limit(0), (1, 2))).isEmpty()


def test_source_mix_meets_targets_deterministically_without_python_udfs(
    spark, medium_dir, capsys
):
    mix = source_mix(spark, medium_dir)
    assert not any(
        keyword in capture_plan(mix, capsys)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = sorted(mix.collect())
    by_source = defaultdict(list)
    assert rows == sorted(source_mix(spark, medium_dir).collect())
    sizes = {
        r["doc_id"]: len(tokenize(r["text"]))
        for r in read_parquet_rows(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    for row in rows:
        assert row.taken <= 3 * row.size
        by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(sum(sizes.values()))
    for source_rows in by_source.values():
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
