"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in pure Spark SQL.

If a source's target is 2.3 times its size, each of its documents gets two guaranteed copies. The
remaining 0.3 is sampled without replacement, with inclusion probability proportional to priority.
Documents are ranked by random odds divided by inclusion odds, and the lowest ranks are selected.
The sample size is fixed in words, so a source deviates from its target by at most half a
document.

To avoid sorting a whole source, a histogram of the ranks locates the narrow bin that contains the
cutoff, and only that bin is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from clinicstar.llm.support.learning import hash_uniform
from clinicstar.llm.support.tables import attach, unique_column_name, stored_result
from clinicstar.operators.running import Earlier, running
from clinicstar.sources.scratch import stage

_NUM_BINS = 2**14


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = stage(
        sources.withColumns({"corpus": lit(0), "unnamed": isnull("source")})
    )
    indexed = running(
        sources, ["corpus"], ["unnamed", "source"], {"place": Earlier.count()}
    )
    cycle_idx = (col("place") % len(cycle)).cast("int")
    return indexed.select("source", get(lit(list(cycle)), cycle_idx).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix and the statistics used to compute it.

    ``size`` is the word count of the full text, split on ASCII whitespace, and ``source_size`` is its
    sum per source. ``budget`` times the total word count is allocated to sources by ``weights``. Each
    ``target`` is capped at ``max_copies`` times the source size, and the excess is redistributed.
    ``inclusion`` is the probability of one copy beyond the guaranteed ones. It is proportional to
    ``priority``, which defaults to ``log1p(size)`` to slightly favour documents with more context.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null and
    empty texts have size 0 and no copies. The random draw depends on ``seed``, ``doc_id`` (nullable)
    and ``text``, so reruns are deterministic and rows equal in both columns are sampled together.
    Returns one row per input row and overwrites existing columns with the five added names.
    """

    def build_doc_stats(size: Column) -> Column:
        raw_priority = log1p(size) if priority is None else priority.cast("double")
        return struct(
            size.alias("size"),
            greatest(nanvl(raw_priority, lit(0.0)), lit(0.0)).alias("priority"),
            hash_uniform(lit(seed), "doc_id", col("text").cast("string")).alias("draw"),
        )

    key_col, stats_col, quota_col = (
        unique_column_name(docs, name) for name in ("origin", "own", "quota")
    )
    word_count = regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    # Bind the expensive word count to a lambda argument so that it is evaluated only once.
    stats_array = transform(
        array(zeroifnull(word_count).cast("bigint")), build_doc_stats
    )
    rows = docs.select(
        "*", _source_join_key().alias(key_col), explode(stats_array).alias(stats_col)
    )
    quotas = _compute_quotas(
        rows.select(key_col, stats_col).toDF("origin", "own"),
        weights,
        budget,
        max_copies,
    )

    planned = attach(
        rows, quotas.toDF(key_col, quota_col), [key_col], deal_by=stats_col
    )
    doc_stats = col(stats_col)
    quota = col(quota_col)
    copies = quota["certain"] + (_pareto_rank(doc_stats, quota) < quota["cut"]).cast(
        "int"
    )
    output_columns = {
        "size": doc_stats["size"],
        "source_size": quota["source_size"],
        "target": quota["target"],
        "inclusion": _inclusion_probability(doc_stats, quota),
        "copies": when(doc_stats["size"] > 0, copies).otherwise(0),
    }
    return planned.withColumns(output_columns).drop(key_col, stats_col, quota_col)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Explode each row of ``plan_mix`` into ``copies`` rows, numbered from 1 in ``copy``."""
    selected = plan_mix(docs, weights, **options).filter("copies > 0")
    return selected.withColumn("copy", explode(sequence(lit(1), "copies")))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _inclusion_probability(doc_stats: Column, quota: Column) -> Column:
    return least(doc_stats["priority"] * quota["chance_per_priority"], lit(1.0))


def _pareto_rank(doc_stats: Column, quota: Column) -> Column:
    """Return Q / (1 + Q) for Q = random odds / inclusion odds; 0 is always sampled and 1 never."""
    draw = doc_stats["draw"]
    probability = _inclusion_probability(doc_stats, quota)
    numerator = draw * (1 - probability)
    return numerator / (numerator + (1 - draw) * probability)


@stored_result
def _compute_quotas(
    rows: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return a struct per ``origin`` with its target, guaranteed copies and rank cutoff."""
    rows = stage(rows)
    # Sum as decimal so that the result does not depend on row order.
    weighted_size = F.sum(expr("own.size * own.priority").cast("decimal(28,9)")).cast(
        "double"
    )
    sizes = rows.groupBy("origin").agg(
        F.sum("own.size").alias("source_size"), weighted_size.alias("mass")
    )
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = stage(
        sizes.join(source_weights, "origin", "left").withColumn("weight", weight)
    )

    size = col("source_size")
    target = _capped_share(sources, budget, (max_copies * size).cast("double"))
    guaranteed_copies = floor(zeroifnull(try_divide(target, size))).cast("int")
    remainder = target - guaranteed_copies * size
    quota = struct(
        size,
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        remainder.alias("rest"),
        zeroifnull(try_divide(remainder, "mass")).alias("chance_per_priority"),
    )
    quotas = sources.select("origin", quota.alias("quota"))
    with_cutoffs = quotas.join(
        _compute_rank_cutoffs(attach(rows, quotas, ["origin"])), "origin", "left"
    )
    final_quota = col("quota").withField("cut", zeroifnull("cut"))
    return with_cutoffs.select("origin", final_quota.alias("quota"))


def _capped_share(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate the budget by weight, redistributing excess until no more sources reach their cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        num_capped, uncapped_weight, remaining_words = sources.agg(
            count_if(is_capped),
            F.sum(when(~is_capped, col("weight"))),
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap, words_per_weight * col("weight"))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _compute_rank_cutoffs(rows: DataFrame) -> DataFrame:
    """Find the rank cutoff per ``origin`` whose sample size is closest to the remaining quota."""

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - col("words")

    ranked = (
        rows.select(
            "origin",
            "own.size",
            "quota.rest",
            _pareto_rank(rows.own, rows.quota).alias("rank"),
        )
        .filter("rank < 1")
        .withColumn("bin", floor(col("rank") * _NUM_BINS))
    )
    cutoff_bins = stage(
        ranked.groupBy("origin", "rest", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("missing", col("rest") - sum_preceding_words("bin"))
        .filter("missing > 0")
        .groupBy("origin")
        .agg(F.max("bin").alias("bin"), F.min("missing").alias("missing"))
    )
    exceeds_quota = sum_preceding_words("rank") + col("words") / 2 > col("missing")
    return (
        attach(ranked, cutoff_bins, ["origin", "bin"])
        .groupBy("origin", "bin", "missing", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cut",
            when(exceeds_quota, col("rank")).otherwise((col("bin") + 1) / _NUM_BINS),
        )
        .groupBy("origin")
        .agg(F.min("cut").alias("cut"))
    )
