"""Entity resolution: find people who are registered under more than one patient id.

Two registrations match if they share a birth date and their cleaned names have an edit distance of
at most one. Registrations with the same birth date and name form one *name variant*, identified by
its lowest id in the ``spelling`` column. Matching runs on variants, so identical registrations add
nothing to the cost of the search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clinicstar.operators.components import connected_components
from clinicstar.operators.similarity import one_edit_links, one_edit_pairs
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_MATCH_COLUMNS = ["dob", "patient_name"]

# Matching variants are expanded into pairs in tiles of about this many registrations per side.
_TILE_SIZE = 500


def _group_name_variants(registrations: DataFrame) -> DataFrame:
    grouped = registrations.groupBy(_MATCH_COLUMNS)
    return stage(
        grouped.agg(F.min("patient_id").alias("spelling"), count("*").alias("size"))
    )


def match_pairs(patients: DataFrame, tile: int = _TILE_SIZE) -> DataFrame:
    """Return every pair of matching registrations, lower id first, with the name edit distance.

    The output is quadratic in the number of registrations that share a variant. Tiling only
    distributes the work across tasks; no pair is dropped.
    """
    registrations = stage(patients.select("patient_id", *_MATCH_COLUMNS))
    variants = _group_name_variants(registrations).withColumn(
        "tiles", ceil(col("size") / tile)
    )
    exact_pairs = variants.filter("size > 1").selectExpr(
        "spelling AS a", "spelling AS b"
    )
    fuzzy_pairs = one_edit_pairs(variants, "spelling", "patient_name", within=["dob"])
    pairs = fuzzy_pairs.unionByName(exact_pairs)
    members = lookup(registrations, variants, _MATCH_COLUMNS).select(
        "spelling", pmod(xxhash64("patient_id"), "tiles"), "patient_id"
    )
    tile_index = explode(sequence(lit(0), col("tiles") - 1))
    tiles = variants.select("spelling", tile_index, "dob")
    pairs = pairs.join(tiles.toDF("a", "tile_a", "dob"), "a")
    pairs = pairs.join(tiles.drop("dob").toDF("b", "tile_b"), "b")
    for side in ("a", "b"):
        ids = members.toDF(side, f"tile_{side}", f"id_{side}")
        pairs = pairs.join(ids.hint("merge"), [side, f"tile_{side}"])
    return pairs.filter("a != b OR id_a < id_b").select(
        least("id_a", "id_b").alias("patient_id_a"),
        greatest("id_a", "id_b").alias("patient_id_b"),
        "dob",
        expr("a != b").cast("bigint").alias("name_distance"),
    )


def identity_clusters(patients: DataFrame) -> DataFrame:
    """Assign each patient a master id: the lowest id among its transitively matched records."""
    registrations = stage(patients.select("patient_id", *_MATCH_COLUMNS))
    variants = _group_name_variants(registrations)
    edges = one_edit_links(variants, "spelling", "patient_name", within=["dob"])
    components = connected_components(edges).toDF("spelling", "component")
    labelled = stage(
        variants.join(components, "spelling", "left").withColumn(
            "component", coalesce("component", "spelling")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("spelling").alias("master_patient_id"),
        F.sum("size").alias("cluster_size"),
    )
    resolved = lookup(
        registrations, lookup(labelled, clusters, ["component"]), _MATCH_COLUMNS
    )
    return resolved.select("patient_id", "master_patient_id", "cluster_size")
