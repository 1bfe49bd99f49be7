"""Test the pivot index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clinicstar.llm.embedding_duplicates import (
    PivotIndex,
    find_embedding_duplicates,
    link_recall,
)
from clinicstar.llm.queries import embedding_groups
from tests.llm.corpus import (
    component_labels,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table

SCHEMA = "vec_id long, embedding array<double>"


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the unit inputs."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    components = component_labels(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()) - 1, component)
        for i, component in enumerate(components)
    ]


def test_dense_cluster_and_duplicates_are_counted_exactly_across_blocks(
    spark, either_size
):
    rng = np.random.default_rng(0)
    base = normalise_vectors(rng.normal(size=(300, 32)))
    cluster = vectors_at_cosine(np.repeat(base[:1], 150, axis=0), 0.975, rng)
    vectors = np.vstack([base, cluster, cluster[:5], np.repeat(base[1:2], 40, axis=0)])
    embeddings = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result = find_embedding_duplicates(embeddings, index=PivotIndex(block_rows=60))
    assert sorted(collect_rows(result)) == brute_force_duplicates(vectors)


@pytest.mark.parametrize("cosine_to_topic", [0.0, 0.85])
def test_high_recall_just_above_threshold_and_no_links_below(spark, cosine_to_topic):
    rng = np.random.default_rng(1)
    topics = np.repeat(normalise_vectors(rng.normal(size=(4, 64))), 500, axis=0)
    base = rng.permutation(vectors_at_cosine(topics, cosine_to_topic, rng))
    above = vectors_at_cosine(base[:1_000], 0.9501, rng)
    below = vectors_at_cosine(base[1_000:], 0.9499, rng)
    embeddings = table(
        spark, SCHEMA, enumerate(np.vstack([base, above, below]).tolist())
    )
    result = find_embedding_duplicates(embeddings)
    linked_rows = collect_rows(result.filter("n_links > 0"))
    assert set(linked_rows) <= {
        (i + offset, 1, i) for i in range(1_000) for offset in (0, 2_000)
    }
    assert len(linked_rows) >= 0.95 * 2_000
    assert link_recall(embeddings, result, query_every=1) == len(linked_rows) / 2_000


def test_embedding_deduplication_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (None, [2e-200, 4e-200]),
        (8, [1e200, 2e200]),
    ]
    rows += [
        (9, [-1.0, -2.0]),
        (None, [2.0, -1.0]),
        (5, [1.0, 2.0, 0.0]),
        (6, [1.0, 2.0, 0.1]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 20)]), "n_links"
    )
    expected = [
        (7, 3, 7),
        (7, 3, 7),
        (None, 3, 7),
        (8, 3, 7),
        (9, 0, 9),
        (None, 0, None),
    ]
    expected += [(5, 1, 5), (6, 1, 5), *((i, 0, i) for i in range(20, 32))]
    assert_same_rows(collect_rows(find_embedding_duplicates(embeddings)), expected)
    assert find_embedding_duplicates(embeddings.filter(lit(False))).isEmpty()


def test_embedding_groups_match_brute_force_on_sample_vectors(spark, medium_dir):
    rows = sorted(
        read_parquet_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = [
        (rows[i]["vec_id"], n_links, rows[component]["vec_id"], i == component)
        for i, n_links, component in brute_force_duplicates(
            np.array([row["embedding"] for row in rows])
        )
    ]
    assert sorted(collect_rows(embedding_groups(spark, medium_dir))) == expected
