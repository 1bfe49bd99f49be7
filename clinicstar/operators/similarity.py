"""Find strings at edit distance 1 without an all-pairs comparison.

A pattern is a string with one wildcard that matches zero or one character. Two distinct strings are
one insertion, deletion or substitution apart if and only if they share a pattern, so blocking on
patterns yields only true matches, regardless of group size.

Patterns are generated in two steps. A whole segment is masked first, and the wildcard is tried at
each position in that segment only if the remainder also occurs in another string. Most strings
therefore cost six shuffled rows, and none costs more than two per character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_MIN_SEGMENTS = 3
_MAX_SEGMENT_LENGTH = 256


def _explode_offsets(stop: Column, step: Column | int = 1) -> Column:
    return explode(sequence(lit(0), stop - 1, lit(step)))


def _split_segments(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Split strings into segments (``stretch``), each with a hash of the remainder (``context``)."""
    # A gap of 1 inserts the wildcard between characters; a gap of 0 substitutes it for one.
    gap = col("_gap")
    size = col("_size")
    offset = col("_offset")
    width = col("_width")
    step = least(ceil(size / _MIN_SEGMENTS).cast("int"), lit(_MAX_SEGMENT_LENGTH))
    segments = (
        df.withColumn("_gap", explode(lit([0, 1])))
        .withColumn("_size", length(text_col) + gap)
        .filter(size > 0)
        .withColumn("_offset", _explode_offsets(size, step))
        .withColumn("_width", least(step, size - offset))
    )
    prefix_and_suffix = [
        F.left(text_col, offset),
        F.right(text_col, size - offset - width),
    ]
    return segments.select(
        col(id_col).alias("id"),
        xxhash64(*within, size, offset, *prefix_and_suffix).alias("context"),
        substring(text_col, offset + 1, width - gap).alias("stretch"),
        width.alias("width"),
    )


def _patterns(segments: DataFrame) -> DataFrame:
    shared_contexts = (
        segments.groupBy("context").count().filter("count > 1").drop("count")
    )
    candidates = stage(lookup(segments, shared_contexts, ["context"]))
    pos, width = col("at"), col("width")
    pattern = xxhash64(
        "context", pos, F.left("stretch", pos), F.right("stretch", width - pos - 1)
    )
    exploded = candidates.withColumn("at", _explode_offsets(width))
    return exploded.select("id", "context", pattern.alias("pattern"))


def _verify_candidates(
    candidates: DataFrame,
    df: DataFrame,
    id_col: str,
    text_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Verify candidate pairs on the actual strings, as hashes collide among billions of patterns."""
    texts = df.select(id_col, text_col, struct(lit(0), *within))
    return (
        candidates.filter("a < b")
        .select("a", "b")
        .distinct()
        .join(texts.toDF("a", "text_a", "group_a"), "a")
        .join(texts.toDF("b", "text_b", "group_b"), "b")
        .filter("group_a = group_b AND levenshtein(text_a, text_b, 1) = 1")
        .select("a", "b")
    )


def one_edit_pairs(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ID pairs ``a < b`` of rows that match on ``within`` and are at edit distance 1.

    The input must already be deduplicated on ``within`` and ``text_col``.
    """
    patterns = _patterns(_split_segments(df, id_col, text_col, within)).drop("context")
    # The planner estimates exploded rows at their source size and would otherwise broadcast them.
    left = patterns.toDF("a", "pattern").hint("merge")
    right = patterns.toDF("b", "pattern")
    return _verify_candidates(left.join(right, "pattern"), df, id_col, text_col, within)


def one_edit_links(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return a subset of ``one_edit_pairs`` with the same connected components.

    Strings that share a pattern are linked to the one with the lowest ID rather than pairwise.
    """
    patterns = _patterns(_split_segments(df, id_col, text_col, within))
    # A pattern matches at most one string per character in the alphabet, bounding the window size.
    min_id = F.min("id").over(Window.partitionBy("pattern", "context"))
    links = patterns.select(min_id.alias("a"), col("id").alias("b"))
    return _verify_candidates(links, df, id_col, text_col, within)
