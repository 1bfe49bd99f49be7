"""Find near-duplicate embeddings with a pivot-permutation index (Tellez et al., 2013).

Each vector is represented by its ranked nearest pivots and added to each pivot's inverted list.
Similar vectors have similar pivot rankings, so two members of a list form a candidate pair if they
share enough pivots. Candidates are verified by exact cosine similarity. Each pair is counted only
in the list of its lowest-numbered shared pivot.

Identical vectors are deduplicated into one node, and long lists are split into tiles of bounded
size. For each node, a tile emits only a link count and one node to merge with, which avoids
emitting every pair in a dense cluster. The number of pivots grows with the square root of the
number of vectors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from clinicstar.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from clinicstar.llm.support.batches import Columns, map_chunks
from clinicstar.llm.support.graph import (
    connected_components,
    min_component_labels,
    with_component_min,
)
from clinicstar.llm.support.tables import stored_result
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_MAX_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot index.

    Vectors are compared if they share at least ``min_shared`` of their ``nearest`` pivots. Pivots
    come from a sample of at most ``max_pivots`` vectors. A task holds two blocks of about
    ``block_rows`` vectors at a time.
    """

    nearest: int = 10
    min_shared: int = 2
    max_pivots: int = 32_768
    block_rows: int = 1_024


@stored_result
def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each row of ``embeddings``.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is
    at least ``min_cosine``. ``component_id`` is the minimum ID in the connected component, and is
    null only if all its IDs are null.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, has no
    links. Vectors of different dimensions are never linked. Duplicate rows count as separate
    vectors linked to each other. Other columns are not read.
    """
    vectors = _with_digest(embeddings)
    nodes = stage(
        vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(first("embedding"), F.min("vec_id"), F.count("*"))
        .toDF("digest", "embedding", "first_id", "copies")
        .withColumn("node", monotonically_increasing_id())
    )
    edges = stage(_find_links_by_tile(nodes, min_cosine, index))
    labels = connected_components(
        stage(edges.filter("a != b").select("a", "b").distinct())
    )
    degrees = stage(
        edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    )
    linked_nodes = stage(
        lookup(with_component_min(nodes, labels, "first_id"), degrees, ["node"], "left")
        .select(
            "digest",
            "least",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return lookup(vectors.drop("embedding"), linked_nodes, ["digest"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("least", "vec_id").alias("component_id"),
    )


def link_recall(
    embeddings: DataFrame,
    duplicates: DataFrame,
    min_cosine: float = 0.95,
    query_every: int = 50,
) -> float:
    """Estimate the link recall of ``duplicates`` against a brute-force search.

    Rows with an ID divisible by ``query_every`` are the queries. Returns 1 if they have no true
    links. Use this to tune the index for a new kind of embedding.
    """
    is_query = col("vec_id") % query_every == 0
    vectors = _with_digest(embeddings).dropna(subset="digest")
    sides = {True: vectors.filter(is_query), False: vectors}
    n_blocks = {
        side: 1 + df.count() // PivotIndex.block_rows for side, df in sides.items()
    }

    def assign_tiles(side: bool) -> DataFrame:
        block = pmod(F.hash("vec_id", "digest"), lit(n_blocks[side]))
        other = col("other")
        tile = array(size("embedding"), *((block, other) if side else (other, block)))
        other_blocks = explode(sequence(lit(0), lit(n_blocks[not side] - 1)))
        replicated = sides[side].withColumn("other", other_blocks)
        return replicated.select(
            tile.alias("tile"), lit(side).alias("is_query"), "embedding"
        )

    def count_similar_pairs(tile: pa.Table) -> pa.Table:
        normalized = _normalize_vectors(tile["embedding"].combine_chunks())
        query_mask = tile["is_query"].to_numpy()
        return pa.table(
            {
                "close": [
                    np.count_nonzero(
                        normalized[query_mask] @ normalized[~query_mask].T >= min_cosine
                    )
                ]
            }
        )

    tile_counts = (
        assign_tiles(True)
        .union(assign_tiles(False))
        .groupBy("tile")
        .applyInArrow(count_similar_pairs, "close long")
    )
    true_links = (tile_counts.agg(F.sum("close")).first()[0] or 0) - sides[True].count()
    found_links = duplicates.filter(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of each vector's values, or null if the vector is invalid."""
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, array(xxhash64(vector), xxhash64(lit(1), vector)))
    return embeddings.select(
        col("vec_id").cast("bigint"), vector, digest.alias("digest")
    )


def _normalize_vectors(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """L2-normalize vectors, then zero-pad or wrap them to ``dim`` dimensions where needed."""
    lengths = vectors.value_lengths().to_numpy()
    dim = dim or int(lengths.max())
    offsets = lengths_to_offsets(lengths)
    values = np.asarray(vectors.flatten(), np.float64)
    # Scale by the maximum absolute value first so that squaring does not overflow or underflow.
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    if (lengths != dim).any():
        flat_indices = parent_indices(offsets) * dim + concat_ranges(0, lengths) % dim
        values = np.bincount(flat_indices, values, len(lengths) * dim)
    return values.reshape(-1, dim)


def _select_pivots(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample well-separated pivots from the vectors with the most common dimension.

    If one dense cluster held several pivots, its members would rank them at random, which would
    split the cluster.
    """
    count, dim = nodes.agg(F.count("*"), mode(size("embedding"), True)).first()
    if not count:
        return np.ones((1, 1), np.float32)
    sample_size = min(math.ceil(index.nearest * math.sqrt(count) / 2), index.max_pivots)
    sample = (
        nodes.filter(size("embedding") == dim)
        .orderBy("digest")
        .limit(sample_size)
        .toArrow()
    )
    candidates = _normalize_vectors(sample["embedding"].combine_chunks()).astype(
        np.float32
    )
    median_angle = math.acos(
        np.clip(np.median(candidates[:256] @ candidates[:256].T), -1, 1)
    )
    max_pivot_cosine = min(
        math.cos(min(2 * math.acos(min_cosine), median_angle / 2)), min_cosine
    )
    pivots, n_pivots = np.empty_like(candidates), 0
    for vector in candidates:
        if not (pivots[:n_pivots] @ vector >= max_pivot_cosine).any():
            pivots[n_pivots] = vector
            n_pivots += 1
    return pivots[:n_pivots]


def _find_nearest_pivots(
    nodes: pa.RecordBatch, pivots: np.ndarray, nearest: int
) -> Columns:
    normalized = _normalize_vectors(nodes["embedding"], pivots.shape[1]).astype(
        np.float32
    )
    rankings = []
    for batch in np.array_split(
        normalized, 1 + len(normalized) * len(pivots) // _MAX_SCORES_PER_BATCH
    ):
        distances = -batch @ pivots.T
        top_k = np.argpartition(distances, nearest - 1)[:, :nearest]
        order = np.argsort(np.take_along_axis(distances, top_k, 1))
        rankings.append(np.take_along_axis(top_k, order, 1).ravel())
    pivot_ids = pa.FixedSizeListArray.from_arrays(np.concatenate(rankings), nearest)
    return {name: nodes[name] for name in nodes.column_names} | {"near": pivot_ids}


def _find_links_by_tile(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return one row per tile and linked node ``a``.

    ``links`` is the node's link count in that tile, and ``b`` represents its component there.
    """
    pivots = _select_pivots(nodes, min_cosine, index)
    nearest = min(index.nearest, len(pivots))
    vectors = nodes.select("node", "copies", "embedding")
    assign_pivots = partial(_find_nearest_pivots, pivots=pivots, nearest=nearest)
    schema = (
        f"node long, copies long, embedding {vectors.dtypes[2][1]}, near array<int>"
    )
    postings = stage(
        map_chunks(vectors, assign_pivots, schema, bulk="embedding")
    ).select("*", size("embedding").alias("width"), explode("near").alias("pivot"))
    n_blocks = ceil(F.count("*") / index.block_rows).cast("int").alias("blocks")
    block_counts = stage(postings.groupBy("width", "pivot").agg(n_blocks))
    min_shared = min(index.min_shared, nearest)

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.combine_chunks().to_batches()[0], min_cosine, min_shared)

    return (
        lookup(postings, block_counts, ["width", "pivot"])
        .withColumn("block", pmod(F.hash("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("tile", sort_array(array("block", "other")))
        .groupBy("width", "pivot", "tile")
        .applyInArrow(link_tile, "a long, b long, links long")
    )


def _shared_pivot_mask(
    pivot_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    min_shared: int,
) -> np.ndarray:
    """Flag pairs that share at least ``min_shared`` pivots, none with an ID below ``pivot``."""
    unique_ids, local_ids = np.unique(pivot_ids.ravel(), return_inverse=True)
    local_ids, sentinel = local_ids.reshape(pivot_ids.shape), pivot_ids.shape[1] + 1
    inverted_index = np.zeros(
        (len(unique_ids), len(right)), np.min_scalar_type(sentinel**2)
    )
    inverted_index[local_ids[right].T, np.arange(len(right))] = np.where(
        pivot_ids[right].T < pivot, sentinel, 1
    )
    shared_counts = sum(
        inverted_index[ids_at_rank] for ids_at_rank in local_ids[left].T
    )
    return (shared_counts >= min_shared) & (shared_counts < sentinel)


def _link_tile(tile: pa.RecordBatch, min_cosine: float, min_shared: int) -> pa.Table:
    node, copies, block, other = (
        tile[c].to_numpy() for c in ("node", "copies", "block", "other")
    )
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    pivot_ids = tile["near"].flatten().to_numpy().reshape(len(node), -1)
    is_candidate = _shared_pivot_mask(
        pivot_ids, left, right, tile["pivot"][0].as_py(), min_shared
    )
    if block[0] == other[0]:
        is_candidate = np.triu(is_candidate, 1)
    has_candidate = is_candidate.any(axis=1)
    left = left[has_candidate]
    normalized = _normalize_vectors(tile["embedding"])
    rows, columns = np.nonzero(
        is_candidate[has_candidate]
        & (normalized[left] @ normalized[right].T >= min_cosine)
    )

    src = left[rows]
    dst = right[columns]
    link_counts = np.zeros(len(node), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    representatives = node[min_component_labels(src, dst, len(node))]
    return pa.table({"a": node, "b": representatives, "links": link_counts}).filter(
        link_counts > 0
    )
