"""Test the LSH forest against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from clinicstar.llm import near_duplicates
from clinicstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    forest_size,
    find_prefix_candidates,
    rare_prefixes,
)
from clinicstar.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    make_documents,
    replace_words,
    component_labels,
    random_text,
    ngrams,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows, table


def brute_force_duplicates(
    texts: list[str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = [set(ngrams(tokenize(text), shingle_words)) for text in texts]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)) > 0
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        (i, len(shingles[i]), component)
        for i, component in enumerate(component_labels(len(shingles), edges))
    ]


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of one text with pairwise Jaccard similarities above and below 0.8."""
    rng = random.Random(0)
    base = random_text("crowd", 150)
    return [
        replace_words(base, rng.sample(range(150), rng.randint(1, 4)), i)
        for i in range(count)
    ]


def test_components_match_brute_force(spark, either_size):
    base = random_text(1, 200)
    long_text = random_text(2, 120_000)
    footer = random_text(3, 60)
    chain = [replace_words(base, range(0, 30 * steps, 10)) for steps in range(6)]
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two",
        "ÄB",
        "äb",
        "x " * 50,
        "x " * 9,
    ]
    boilerplate = [f"{random_text(i, 25)} {footer}" for i in range(10, 60)]
    texts = [
        *chain,
        *edge_cases,
        *boilerplate,
        *make_near_duplicates(60),
        long_text,
        replace_words(long_text, [119_999]),
    ]
    result = find_near_duplicates(make_documents(spark, enumerate(texts)))
    assert sorted(collect_rows(result)) == brute_force_duplicates(texts, 5, 80)


def test_dense_clusters_are_resolved_without_forest_candidates(spark, monkeypatch):
    original_fn = near_duplicates._forest_candidates
    monkeypatch.setattr(
        near_duplicates, "_forest_candidates", lambda *args: original_fn(*args).limit(0)
    )
    texts = make_near_duplicates(80)
    result = find_near_duplicates(make_documents(spark, enumerate(texts)))
    assert sorted(collect_rows(result)) == brute_force_duplicates(texts, 5, 80)


def test_threshold_is_inclusive_and_exact(spark):
    # 17 of 20 shingles are exactly 85%; 84 of 99 are just below.
    texts = [
        random_text(1, 22),
        random_text(1, 19),
        random_text(2, 101),
        random_text(2, 86),
    ]
    result = find_near_duplicates(make_documents(spark, enumerate(texts)), 3, 0.85)
    assert sorted(collect_rows(result)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 99, 2),
        (3, 84, 3),
    ]


def test_prefix_filter_skips_same_component_and_boilerplate_pairs(spark):
    duplicate_rows = [(i, 0, [*range(100), 1_000 + i]) for i in range(30)]
    boilerplate_rows = [
        (i, i, [*range(70), *range(100 * i, 100 * i + 30)]) for i in range(30, 60)
    ]
    unlinked_row = (60, 60, list(range(95)))
    schema = "node long, component long, shingles array<long>"
    threshold = Fraction(4, 5)
    prefixes = rare_prefixes(
        table(spark, schema, [*duplicate_rows, *boilerplate_rows, unlinked_row]),
        threshold,
    )
    assert set(collect_rows(find_prefix_candidates(prefixes, threshold))) == {
        (i, 60) for i in range(30)
    }


def test_null_and_duplicate_ids(spark):
    a, b, c = (random_text(seed, 30) for seed in "abc")
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (9, a),
        (9, b),
        (None, c),
        (None, c),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "place", "component_id", "node"
    )
    components = [
        (None, 7),
        (7, 7),
        (7, 7),
        (9, 7),
        (9, 9),
        (None, None),
        (None, None),
        (3, 3),
        (3, 3),
    ]
    assert_same_rows(
        collect_rows(find_near_duplicates(docs), "doc_id", "component_id"), components
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(7, a, "mine"), (9, b, "mine"), (None, c, "mine"), (3, None, "mine")]
    assert_same_rows(collect_rows(deduplicated, "doc_id", "text", "place"), expected)


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_lower_thresholds_use_more_trees():
    assert forest_size(0.5)[0] > forest_size(0.8)[0]
    assert all(forest_size(threshold)[1] >= 1 for threshold in (0.4, 0.6, 0.8, 1.0))
    with pytest.raises(ValueError):
        forest_size(0.1)


def test_near_duplicate_groups_match_brute_force_on_sample_corpus(spark, medium_dir):
    docs = sorted(
        read_parquet_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (docs[i]["doc_id"], n_shingles, docs[component]["doc_id"], i == component)
        for i, n_shingles, component in brute_force_duplicates(
            [row["text"] for row in docs], 3, 85
        )
    ]
    assert sorted(collect_rows(near_duplicate_groups(spark, medium_dir))) == expected
