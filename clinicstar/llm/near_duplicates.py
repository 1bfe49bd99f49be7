"""Near-duplicate document detection with a MinHash LSH forest (Bawa et al., WWW 2005).

Documents with identical shingle sets are collapsed into one node. Each tree sorts the nodes by a
different rotation of their MinHash signatures. Its first levels define an LSH bucket (*region*),
which is split by longer prefixes until only a few nodes share one. Those nodes, and adjacent nodes
in sort order, form the candidate pairs, and every edge is verified on the full shingle sets.

Splitting keeps the cost of a large region linear, but may separate a true match. Nodes in large
regions that still span several components therefore also go through an exact prefix filter (Xiao
et al., WWW 2008). It only generates pairs that would merge two components, which avoids an
all-pairs comparison within a large cluster of near duplicates.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from clinicstar.llm.support.arrays import distinct, mix64
from clinicstar.llm.support.batches import Columns, map_chunks
from clinicstar.llm.support.graph import connected_components, with_component_min
from clinicstar.llm.support.tables import (
    DOC_KEY_SCHEMA,
    doc_key,
    join_docs,
    select_keyed_texts,
    unique_column_name,
    stored_result,
    attach_texts,
)
from clinicstar.llm.support.words import TokenizedTexts, to_utf8_bytes
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_MIN_TREES = 32
_REGION_DEPTH = 4
_EXTRA_DEPTH = 8
_LABEL_BYTES = 2
_LEAF_NODES = 8
# Larger regions are sharded across tasks, with a different shard assignment in each tree.
_SHARD_NODES = 512
# Probability that a pair at the threshold shares too few regions. Drops quickly above it.
_MISS_RATE = 1e-4


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``similarity``, and ``component_id`` is the
    smallest id in the connected component. A text shorter than a shingle yields one shingle, and
    long texts are not truncated. A null or empty text has no shingles and matches nothing.

    Matching is based on text, so duplicate rows and rows that share an id each get their own
    result. A null id is chosen only if the component has no other id. No other column is read.
    """
    return _find_duplicate_groups(
        docs, shingle_words, Fraction(str(similarity))
    ).select(
        col("doc.id").alias("doc_id"),
        "n_shingles",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by text hash, then by full-row hash.
    """
    groups = _find_duplicate_groups(docs, shingle_words, Fraction(str(similarity)))
    duplicate_keys = stage(
        groups.groupBy("doc", (col("doc") == col("keeper")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = join_docs(docs, duplicate_keys.select("doc"), "anti")
    tied_keys = duplicate_keys.filter("stays").select("doc")
    if tied_keys.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy(doc_key()).orderBy(xxhash64(struct("*").cast("string")))
    ranked = join_docs(docs, tied_keys, "semi").withColumn(
        rank_col, row_number().over(window)
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


@stored_result
def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``keeper``, its component's minimum key."""
    num_trees, min_collisions = forest_size(float(similarity))
    sketch_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        labels=num_trees * _REGION_DEPTH,
    )
    schema = f"doc {DOC_KEY_SCHEMA}, n_shingles long, digest binary, signature binary"
    sketches = stage(map_chunks(select_keyed_texts(docs), sketch_fn, schema))
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"), first("signature").alias("signature"), count("*")
        )
        .toDF("digest", "doc", "signature", "copies")
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_region_collisions(nodes, num_trees)
    candidate_nodes = stage(
        members.groupBy("node").count().filter(f"count >= {min_collisions}")
    )
    candidates = stage(
        lookup(nodes, candidate_nodes, ["node"], "semi").select("doc", "node")
    )
    shingle_fn = partial(_shingle_batch, shingle_words=shingle_words)
    sets = map_chunks(
        attach_texts(docs, candidates), shingle_fn, "node long, shingles array<long>"
    )
    labels = _link(
        members, stage(sets.dropDuplicates(["node"])), similarity, min_collisions
    )

    duplicates = with_component_min(nodes, labels, "doc").filter(
        "copies > 1 OR least != doc"
    )
    canonical_keys = stage(duplicates.select("digest", "least"))
    return lookup(sketches, canonical_keys, ["digest"], "left").select(
        "doc", "n_shingles", coalesce("least", "doc").alias("keeper")
    )


def forest_size(similarity: float) -> tuple[int, int]:
    """Return the tree count and the number of collisions a matching pair almost surely reaches."""
    if not 0.4 <= similarity <= 1:
        raise ValueError("the similarity must lie between 0.4 and 1")
    p_collision, n = similarity**_REGION_DEPTH, _MIN_TREES
    while (1 - p_collision) ** n > _MISS_RATE:
        n += 1
    pmf = (
        math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
        for k in range(n)
    )
    return n, sum(cdf <= _MISS_RATE for cdf in accumulate(pmf))


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*TokenizedTexts(to_utf8_bytes(texts)).shingles(shingle_words))


def _shingle_batch(docs: pa.RecordBatch, shingle_words: int) -> Columns:
    shingles, offsets = _compute_shingle_sets(docs["text"], shingle_words)
    sets = pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))
    return {"node": docs["node"], "shingles": sets}


def _compute_signatures(
    docs: pa.RecordBatch, shingle_words: int, labels: int
) -> Columns:
    shingles, offsets = _compute_shingle_sets(docs["text"], shingle_words)
    sizes = np.diff(offsets)
    # Multiplying by an odd number modulo 2**32 permutes the odd numbers.
    values = shingles.astype(np.uint32) | 1
    starts = offsets[:-1][sizes > 0]
    multipliers = mix64(np.arange(1, labels + 1, dtype=np.uint64)).astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    signatures = np.zeros((len(sizes), labels), f"<u{_LABEL_BYTES}")
    signatures[sizes > 0] = np.column_stack(min_hashes) >> 1
    return {
        "doc": docs["doc"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        "signature": [signature.tobytes() for signature in signatures],
    }


def _find_region_collisions(nodes: DataFrame, num_trees: int) -> DataFrame:
    """Return a node's ``region`` and remaining ``path`` for each tree where it has a collision."""

    def slice_signature(offset: int, num_levels: int) -> Column:
        start = (col("tree") * _REGION_DEPTH + offset) * _LABEL_BYTES + 1
        return substring("ring", start, num_levels * _LABEL_BYTES)

    entries = (
        nodes.select("node", concat("signature", "signature").alias("ring"))
        .withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
        .select(
            "node",
            xxhash64("tree", slice_signature(0, _REGION_DEPTH)).alias("region"),
            slice_signature(_REGION_DEPTH, _EXTRA_DEPTH).alias("path"),
        )
    )
    shared = stage(
        entries.groupBy("region").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return stage(lookup(entries, shared, ["region"]))


class _LinkGraph:
    """Graph of the edges verified so far, with their connected component ``labels``."""

    def __init__(self, sets: DataFrame, similarity: Fraction, pairs: DataFrame):
        self._confirm = partial(_verify_pairs, sets=sets, similarity=similarity)
        self._links = stage(self._confirm(pairs))
        self.labels = connected_components(self._links)

    def try_also(self, pairs: DataFrame) -> None:
        new_edges = stage(self._confirm(pairs.distinct()))
        if not new_edges.isEmpty():
            self._links = self._links.union(new_edges)
            self.labels = connected_components(self._links)

    def labelled(self, rows: DataFrame, **node_cols: str) -> DataFrame:
        """Add the current component label of each node column, using its keyword as the name."""
        for output_col, node_col in node_cols.items():
            rows = lookup(rows, self.labels.toDF(node_col, "label"), [node_col], "left")
            rows = rows.withColumn(output_col, coalesce("label", node_col)).drop(
                "label"
            )
        return rows


def _link(
    members: DataFrame, sets: DataFrame, similarity: Fraction, meetings: int
) -> DataFrame:
    """Compute component labels, skipping most comparisons between already connected nodes."""
    candidates = stage(_forest_candidates(members, meetings))
    # The best candidate and two arbitrary ones are enough to connect almost every component.
    neighbours = array_distinct(array(max_by("a", "evidence"), F.min("a"), F.max("a")))
    seed_pairs = (
        candidates.groupBy("b").agg(neighbours.alias("a")).withColumn("a", explode("a"))
    )
    graph = _LinkGraph(sets, similarity, seed_pairs)

    unconnected = graph.labelled(candidates, of_a="a", of_b="b").filter("of_a != of_b")[
        "a", "b"
    ]
    unresolved_nodes = _find_unresolved_nodes(
        graph.labelled(members, component="node"), meetings
    )
    if unresolved_nodes.isEmpty():
        graph.try_also(unconnected)
        return graph.labels
    prefixes = rare_prefixes(lookup(sets, unresolved_nodes, ["node"]), similarity)
    graph.try_also(unconnected.union(_pair_with_hubs(prefixes, similarity)))
    relabelled = graph.labelled(
        prefixes, component="node", main_component="main_component"
    )
    graph.try_also(find_prefix_candidates(stage(relabelled), similarity))
    return graph.labels


def _common_prefix_depth(path: Column, other: Column) -> Column:
    depth = when(path == other, _EXTRA_DEPTH)
    for level in range(_EXTRA_DEPTH):
        length = (level + 1) * _LABEL_BYTES
        depth = depth.when(
            substring(path, 1, length) != substring(other, 1, length), level
        )
    return depth


def _forest_candidates(members: DataFrame, meetings: int) -> DataFrame:
    """Return pairs ``a < b`` that are neighbours in enough trees, or at maximum depth in one."""
    shard = pmod(xxhash64("region", "node"), ceil(col("crowd") / _SHARD_NODES))
    window = Window.partitionBy("region", "shard").orderBy("path", "node")
    path = col("path")
    # A prefix overflows a leaf if two nodes _LEAF_NODES rows apart both share it.
    lead_depth = _common_prefix_depth(path, col("far_path"))
    overflow_depth = coalesce(
        F.max(lead_depth).over(window.rowsBetween(-_LEAF_NODES, 0)), lit(-1)
    )
    following = collect_list(struct("node", "path")).over(
        window.rowsBetween(1, _LEAF_NODES - 1)
    )
    neighbours = F.filter(
        "following",
        lambda other, i: (i == 0)
        | (_common_prefix_depth(path, other.path) > col("crowded_depth")),
    )
    depth = _common_prefix_depth(path, col("other.path"))
    return (
        members.withColumn("shard", shard)
        .withColumn("far_path", lead("path", _LEAF_NODES).over(window))
        .withColumns({"crowded_depth": overflow_depth, "following": following})
        .select("node", "path", explode(neighbours).alias("other"))
        .select(*_canonical_pair("node", "other.node"), depth.alias("depth"))
        .groupBy("a", "b")
        .agg(
            F.sum(col("depth") + _REGION_DEPTH).alias("evidence"),
            ((count("*") >= meetings) | (F.max("depth") == _EXTRA_DEPTH)).alias(
                "is_likely"
            ),
        )
        .filter("is_likely")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup(pairs, sets.toDF(side, f"set_{side}"), [side])
    overlap = F.size(array_intersect("set_a", "set_b"))
    return pairs.filter(
        _meets_jaccard_threshold(overlap, F.size("set_a"), F.size("set_b"), similarity)
    )["a", "b"]


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, similarity: Fraction
) -> Column:
    """Check the Jaccard threshold for intersection size ``overlap``, using integer arithmetic."""
    num = similarity.numerator
    denom = similarity.denominator
    return (
        overlap.cast("bigint") * (denom + num)
        >= (size.cast("bigint") + other_size) * num
    )


def _find_unresolved_nodes(members: DataFrame, meetings: int) -> DataFrame:
    """Find nodes in ``meetings`` or more multi-component regions, at least one above leaf size."""
    regions = members.groupBy("region").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    is_unresolved = (count("*") >= meetings) & (F.max("crowd") > _LEAF_NODES)
    return stage(
        lookup(members, stage(regions.filter("mixed")), ["region"], "semi")
        .groupBy("node", "component")
        .agg(is_unresolved.alias("is_unsettled"))
        .filter("is_unsettled")
    )


def rare_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each node's prefix: shingles that could be its first shared with another component.

    With shingles in ascending frequency order, two matching sets must both have enough remaining
    (``left``) at their first shared shingle. Boilerplate sorts last, so it yields no candidates.
    """
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    cross_component_shingles = stage(
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(F.sum("count"), max_by("component", "count"), F.min("size"), count("*"))
        .toDF("shingle", "holders", "main_component", "smallest", "components")
        .filter("components > 1")
    )
    remaining, size = col("left"), col("size")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return stage(
        lookup(postings, cross_component_shingles, ["shingle"])
        .withColumn("left", row_number().over(frequency_window))
        .filter(
            _meets_jaccard_threshold(
                remaining, size, greatest(remaining, "smallest"), similarity
            )
        )
        .select("shingle", "node", "size", "left", "component", "main_component")
    )


def _pair_with_hubs(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each shingle's nodes with its hub, the node with the most slack over the threshold.

    The hub is typically the original document. This connects a cluster's peripheral nodes with
    one comparison each, leaving little work for the full prefix filter.
    """
    slack = col("left") - float(similarity / (1 + similarity)) * col("size")
    hub = max_by(struct("node", "component"), slack).alias("central")
    return (
        lookup(prefixes, stage(prefixes.groupBy("shingle").agg(hub)), ["shingle"])
        .filter("component != central.component")
        .select(_canonical_pair("node", "central.node"))
    )


def find_prefix_candidates(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return all cross-component node pairs whose ``rare_prefixes`` pass the prefix filter."""
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(col("left"), col("size"), col("size"), similarity)
    )

    def join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        max_overlap = least("x.left", "y.left")
        return (
            smaller.alias("x")
            .join(larger.alias("y"), "shingle")
            .filter("x.component != y.component AND x.size <= y.size")
            .filter(
                _meets_jaccard_threshold(
                    max_overlap, col("x.size"), col("y.size"), similarity
                )
            )
            .select(_canonical_pair("x.node", "y.node"))
        )

    # Use two joins to avoid a self-join of the component in which a shingle is most frequent.
    in_main = col("component") == col("main_component")
    return join_prefixes(short_prefixes.filter(~in_main), prefixes).union(
        join_prefixes(short_prefixes.filter(in_main), prefixes.filter(~in_main))
    )


def _canonical_pair(node: str, other: str) -> list[Column]:
    return [least(node, other).alias("a"), greatest(node, other).alias("b")]
