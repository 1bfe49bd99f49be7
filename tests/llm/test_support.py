"""Test the tokenization, sampling and connected-component helpers used by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from clinicstar.llm.support.arrays import distinct
from clinicstar.llm.support.graph import connected_components, min_component_labels
from clinicstar.llm.support.learning import balanced_sample, fit_logistic, sigmoid
from clinicstar.llm.support.words import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    to_utf8_bytes,
)
from clinicstar.sources.scratch import stage
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    SPACED_WORD,
    component_labels,
    ngrams,
    tokenize,
)
from tests.support import collect_rows, table
from tests.support import settings as session_settings

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "7",
    "longerthan8",
    " ",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "-",
    "\0",
    "語",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [(NON_SPACE, SPACED_WORD), (ALPHANUMERIC, ALPHANUMERIC_WORD)],
    ids=["between spaces", "alphanumeric"],
)
@hypothesis_settings
@given(texts=TEXTS, length=st.integers(1, 4))
def test_shingle_hashes_match_iff_tokens_match(alphabet, pattern, texts, length):
    tokenized = TokenizedTexts(to_utf8_bytes(pa.array(texts, pa.string())), alphabet)
    expected = [ngrams(tokenize(text, pattern), length) for text in texts]
    hashes, offsets = tokenized.shingles(length)
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert (
        len(set(zip(all_shingles, hashes, strict=True)))
        == len(set(all_shingles))
        == len(set(hashes))
    )
    assert np.diff(distinct(hashes, offsets)[1]).tolist() == [
        len(set(shingles)) for shingles in expected
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_labels_nodes_with_min_id_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert min_component_labels(src, dst, 30).tolist() == component_labels(30, edges)


def test_connected_components_merge_across_batches(spark, either_size):
    chain = [(node, node + 1) for node in range(39)]
    star = [(node, 99) for node in range(40, 99)]
    edges = [*chain, *star, (100, 101), (101, 100)]
    edges_df = stage(table(spark, "a long, b long", edges).repartition(6))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        labels = dict(collect_rows(connected_components(edges_df)))
    min_node_by_label = {labels[node]: node for node in sorted(labels, reverse=True)}
    assert [min_node_by_label[labels[node]] for node in range(102)] == component_labels(
        102, edges
    )
    assert all(labels[label] == label for label in min_node_by_label)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5_000).select(
        col("id").cast("string").alias("text"), expr("id < 200 y")
    )
    sample = sorted(collect_rows(balanced_sample(df, "y", 100)))
    assert 70 <= len(sample) <= 100
    assert min(Counter(label for _, label, _, _ in sample).values()) >= 30
    assert {(label, weight) for _, label, weight, _ in sample} == {
        (True, 4.0),
        (False, 96.0),
    }
    assert sorted(collect_rows(balanced_sample(df.repartition(3), "y", 100))) == sample


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    coefficients, intercept = fit_logistic(
        features, labels, np.ones(len(labels)), ridge=0.1
    )
    assert [*coefficients, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)
