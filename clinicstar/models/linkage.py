"""Probabilistic record linkage for patients (Fellegi and Sunter, 1969).

Each candidate pair gets an agreement level for name, birth date and gender. A level's weight
depends on its probability among true matches (*m*) relative to non-matches (*u*). *u* is estimated
from random pairs and, for exact matches, from term frequency, so a placeholder birth date carries
little weight. *m* and the match count are estimated without labels by expectation maximisation.

Blocking covers every pair with up to two name errors and equal birth dates, or one error in each,
regardless of gender. A name error is the insertion, deletion or substitution of a letter.
Transposed letters or words do not count, because blocking keys ignore letter order.
Records that agree on all three fields are paired with the one with the lowest id, which represents
them in all other pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    col,
    count,
    dayofmonth,
    exp,
    explode,
    expr,
    get,
    least,
    levenshtein,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from clinicstar.operators.frames import union_all
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage, stage_all

# Agreement levels for each field, from strongest to weakest.
GRADES = {
    "name": ("equal", "one_edit", "similar", "shared_word", "different"),
    "dob": ("equal", "one_slip", "different"),
    "gender": ("equal", "unknown", "different"),
}

_FIELDS = list(GRADES)
_SIMILAR_EDITS = 3
_EM_ITERATIONS = 100
# Mapping characters of all scripts to this many buckets bounds the blocking keys per name.
_LETTER_CLASSES = 61


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds of a match, and the log of *m* for each field and agreement level."""

    prior: float
    log_m: dict[str, list[float]]

    def weight(self) -> Column:
        """Return the match weight (log odds) of a compared pair."""
        total_log_m = sum(get(lit(self.log_m[field]), field) for field in _FIELDS)
        return self.prior + total_log_m - col("log_u")


def link_patients(patients: DataFrame, min_probability: float = 0.0) -> DataFrame:
    """Return cleaned patient pairs with agreement levels, ``match_probability`` and ``match_rank``.

    All scored pairs are returned unless ``min_probability`` is raised. ``records_a`` and
    ``records_b`` count the identical records that each side represents.
    """
    clean_name = trim(
        regexp_replace(lower("patient_name"), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    gender = when(col("gender").isin("M", "F"), col("gender"))
    records = stage(
        patients.select("patient_id", clean_name, "dob", gender).toDF("id", *_FIELDS)
    )
    counts = stage_all(
        {
            "distinct": records.groupBy(_FIELDS).agg(
                F.min("id").alias("id"), _count("records")
            ),
            "name": records.groupBy("name").agg(_count("same_name")),
            "dob": records.groupBy("dob").agg(_count("same_dob")),
        }
    )
    staged = stage_all(
        {
            "records": lookup(
                lookup(records, counts["name"], ["name"]), counts["dob"], ["dob"]
            ),
            "candidates": _find_candidate_pairs(records, counts["distinct"]),
            "strangers": _sample_random_pairs(records),
        }
    )
    num_records = records.count()
    log_u = _log_u_probability(
        _compare_pairs(staged["strangers"], staged["records"]), num_records
    )
    comparisons = stage(
        _compare_pairs(staged["candidates"], staged["records"]).withColumn(
            "log_u", log_u
        )
    )
    weighted = comparisons.withColumn(
        "match_weight", _fit_model(comparisons, num_records).weight()
    )
    scored = weighted.withColumn(
        "match_probability", 1 / (1 + exp(-col("match_weight")))
    )
    matches = scored.filter(col("match_probability") >= min_probability)
    order = ["match_weight", "a", "b"]
    return running(
        matches, [], order, {"better": Earlier.count()}, descending=True
    ).select(
        col("a").alias("patient_id_a"),
        col("b").alias("patient_id_b"),
        "records_a",
        "records_b",
        *(get(lit(list(GRADES[f])), f).alias(f"{f}_agreement") for f in _FIELDS),
        "match_weight",
        "match_probability",
        (col("better") + 1).alias("match_rank"),
    )


def _count(name: str) -> Column:
    return count("*").alias(name)


def _date_blocking_keys(dob: Column) -> Column:
    """Build blocking keys shared by dates that differ in one component or by a day/month swap."""
    year = F.year(dob)
    month = F.month(dob)
    day = dayofmonth(dob)
    key_parts = [
        (year, month),
        (year, day),
        (month, day),
        (year, month + day, month * day),
    ]
    return array(
        [xxhash64(lit(index), *parts) for index, parts in enumerate(key_parts)]
    )


def _sample_random_pairs(records: DataFrame) -> DataFrame:
    """Pair each record with its neighbour in a random order."""
    shuffled = records.select(xxhash64("id").alias("place"), col("id").alias("a"))
    return running(shuffled, [], ["place", "a"], {"b": Earlier.nearest("a")})[
        "a", "b"
    ].dropna()


def _build_blocking_keys(distinct: DataFrame) -> DataFrame:
    """Build blocking keys such that sufficiently similar records share at least one.

    A name's key is the sum of its letter hashes, with up to two letters removed.
    """

    def hash_letter(letter: Column) -> Column:
        return shiftright(xxhash64(F.ascii(letter) % _LETTER_CLASSES), 24)

    codes = col("codes")
    distinct_codes = col("kinds")
    total = col("total")
    letters = regexp_extract_all("name", lit(r"\S"), 0)
    summary = {
        "total": aggregate(codes, lit(0).cast("bigint"), lambda acc, x: acc + x),
        "kinds": array_append(array_distinct(codes), lit(0).cast("bigint")),
    }
    hashed = distinct.withColumn("codes", transform(letters, hash_letter)).withColumns(
        summary
    )
    names = stage(hashed.select("id", "dob", total, distinct_codes))
    one_deletion = names.select("*", posexplode(distinct_codes).alias("place", "first"))
    with_date_keys = one_deletion.withColumn(
        "date_key", explode(_date_blocking_keys(col("dob")))
    )
    two_deletions = one_deletion.withColumn(
        "second", explode(F.slice(distinct_codes, 1, col("place") + 1))
    )
    return with_date_keys.selectExpr(
        "xxhash64(date_key, total - first) AS block", "id"
    ).union(two_deletions.selectExpr("xxhash64(dob, total - first - second)", "id"))


def _find_candidate_pairs(records: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return candidate pairs ``a < b`` and how many identical records each side represents."""
    duplicates = lookup(records.withColumnRenamed("id", "b"), distinct, _FIELDS).filter(
        "id < b"
    )
    blocks = _build_blocking_keys(distinct)
    # Force a sort-merge join: the planner underestimates exploded rows and would broadcast them.
    block_pairs = (
        blocks.toDF("block", "a").hint("merge").join(blocks.toDF("block", "b"), "block")
    )
    pairs = block_pairs.filter("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            distinct.select("id", "records").toDF(side, f"records_{side}"), side
        )
    return union_all([pairs, duplicates.selectExpr("id AS a", "b")]).fillna(1)


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add each field's index in ``GRADES``, and the name and birth date frequencies of ``a``."""
    packed = records.select("id", struct("*"))
    joined = lookup(pairs, packed.toDF("a", "x"), ["a"]).join(
        packed.toDF("b", "y"), "b"
    )
    edit_distance = levenshtein("x.name", "y.name", _SIMILAR_EDITS)
    x_words, y_words = (
        array_distinct(regexp_extract_all(name, lit(r"\S{3,}"), 0))
        for name in ("x.name", "y.name")
    )
    overlap = size(array_intersect(x_words, y_words))
    min_word_count = least(size(x_words), size(y_words))
    level_conditions = {
        "name": [
            edit_distance == 0,
            edit_distance == 1,
            (edit_distance > 1) | ((overlap >= 2) & (overlap == min_word_count)),
            (overlap >= 1) & (2 * overlap >= min_word_count),
        ],
        "dob": [
            expr("x.dob = y.dob"),
            arrays_overlap(
                _date_blocking_keys(col("x.dob")), _date_blocking_keys(col("y.dob"))
            ),
        ],
        "gender": [
            expr("x.gender = y.gender"),
            expr("x.gender IS NULL OR y.gender IS NULL"),
        ],
    }
    levels = [
        (array_position(array(*conditions, lit(True)), True) - 1)
        .cast("int")
        .alias(field)
        for field, conditions in level_conditions.items()
    ]
    return joined.select(*pairs.columns, *levels, "x.same_name", "x.same_dob")


def _log_u_probability(random_pairs: DataFrame, num_records: int) -> Column:
    """Return the log probability of a pair's agreement pattern among non-matches."""
    patterns = random_pairs.groupBy(_FIELDS).count().toArrow()
    counts = patterns["count"].to_numpy()
    terms = []
    for field in _FIELDS:
        u_prob = get(
            lit(
                _smoothed_grade_frequencies(
                    field, patterns[field].to_numpy(), counts
                ).tolist()
            ),
            field,
        )
        if f"same_{field}" in random_pairs.columns:
            term_frequency = (col(f"same_{field}") - 1) / max(num_records - 1, 1)
            u_prob = when(col(field) == 0, term_frequency).otherwise(u_prob)
        terms.append(log(u_prob))
    return sum(terms)


def _smoothed_grade_frequencies(
    field: str, levels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each agreement level's relative frequency, smoothed to avoid zero probabilities."""
    totals = np.bincount(levels, weights, len(GRADES[field])) + 0.5
    return totals / totals.sum()


def _fit_model(comparisons: DataFrame, num_records: int) -> LinkageModel:
    """Fit the model to the counts of agreement patterns, which number a few thousand at most."""
    rounded = F.round("log_u", 1).alias("log_u")
    patterns = comparisons.groupBy(*_FIELDS, rounded).count().toArrow()
    counts = patterns["count"].to_numpy()
    log_u = patterns["log_u"].to_numpy()
    levels = {field: patterns[field].to_numpy() for field in _FIELDS}
    num_pairs = num_records * (num_records - 1) / 2
    matches = counts * ((levels["name"] <= 1) & (levels["dob"] == 0))
    for _ in range(_EM_ITERATIONS):
        prior = math.log((matches.sum() + 0.5) / (num_pairs - matches.sum() + 0.5))
        log_m = {
            field: np.log(_smoothed_grade_frequencies(field, levels[field], matches))
            for field in _FIELDS
        }
        log_odds = prior + sum(log_m[field][levels[field]] for field in _FIELDS) - log_u
        matches = counts / (1 + np.exp(-log_odds))
    return LinkageModel(
        prior, {field: log_probs.tolist() for field, log_probs in log_m.items()}
    )
