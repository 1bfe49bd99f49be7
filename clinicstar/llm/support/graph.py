"""Group linked documents into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from clinicstar.llm.support.arrays import mix64, salt_hashes
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node reachable via edges ``(a, b)``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _contract_to_stars(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    """Map each node to its ``hub``, the node of lowest ``rank`` reachable within this batch."""
    endpoints = np.column_stack([edges["a"], edges["b"]]).ravel()
    hashes = mix64(
        salt_hashes(endpoints.view(np.uint64), np.full(len(endpoints), seed))
    ).view(np.int64)
    ranks, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    hubs = min_component_labels(inverse[::2], inverse[1::2], len(ranks))
    return pa.record_batch({"node": nodes, "hub": nodes[hubs], "rank": ranks[hubs]})


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` of the materialised edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each batch of edges is contracted to stars
    locally, so a task never holds more than one batch. Hubs that share a node form a smaller
    graph, which is labelled recursively. Each pass assigns new random ranks to the nodes, so even
    a long chain shrinks by a constant fraction.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_contract_to_stars(batch, seed) for batch in batches)

    stars = stage(
        edges.select("a", "b").mapInArrow(
            contract_batches, "node long, hub long, rank long"
        )
    )
    primary_hub = min_by("hub", "rank")
    has_multiple_hubs = F.min("hub") < F.max("hub")
    node_hubs = stage(
        stars.groupBy("node").agg(
            primary_hub.alias("home"), has_multiple_hubs.alias("is_shared")
        )
    )
    shared_nodes = node_hubs.filter("is_shared")
    if shared_nodes.isEmpty():
        return node_hubs.select("node", col("home").alias("component"))
    hub_edges = (
        lookup(stars, shared_nodes, ["node"])
        .selectExpr("hub AS a", "home AS b")
        .filter("a != b")
    )
    hub_components = connected_components(stage(hub_edges.distinct()), seed + 1).toDF(
        "home", "component"
    )
    labelled = lookup(node_hubs, hub_components, ["home"], "left")
    return stage(
        labelled.select("node", coalesce("component", "home").alias("component"))
    )


def with_component_min(
    nodes: DataFrame, labels: DataFrame, value_col: str
) -> DataFrame:
    """Add ``least``, the minimum ``value_col`` per component. Unlabelled nodes use their own."""
    component_values = nodes.select("node", value_col).join(labels, "node")
    component_mins = stage(
        component_values.groupBy("component").agg(F.min(value_col).alias("least"))
    )
    labelled = nodes.join(lookup(labels, component_mins, ["component"]), "node", "left")
    return labelled.withColumn("least", coalesce("least", value_col))
