"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum of itself and its neighbours under a pseudo-random
ordering. The graph shrinks by a constant factor on average, so even a long chain takes only a
logarithmic number of iterations, and small components are fully contracted after one or two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with ``component``, an arbitrary member's id."""
    symmetric = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    graph = stage(edges.select(inline(symmetric)))
    merges = []
    while True:
        leaders = stage(_select_leaders(graph, seed=len(merges)))
        merges.append(leaders)
        graph = stage(_contract_graph(graph, leaders))
        if graph.isEmpty():
            break
    labels = merges.pop()
    for previous_leaders in reversed(merges):
        resolved = lookup(
            previous_leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = resolved.select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    leader = min_by(min_endpoint, least(priority("a"), priority("b")))
    return graph.groupBy(col("a").alias("node")).agg(leader.alias("leader"))


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    # Edges are stored in both directions, so both endpoint columns have the same hot keys.
    hot_keys = find_hot_groups(graph, ["a"])
    for endpoint in ("a", "b"):
        joined = lookup(
            graph, leaders.toDF(endpoint, "leader"), [endpoint], hot=hot_keys
        )
        graph = joined.withColumn(endpoint, col("leader")).drop("leader")
    return graph.filter("a != b").distinct()
