"""Detect benchmark contamination in training text by winnowing (Schleimer et al., SIGMOD 2003).

A word window's fingerprint is its minimum k-gram hash, so adjacent windows usually share a
fingerprint and identical windows always do. Document fingerprints are first checked against a
fixed-size bitmap filter of the benchmark fingerprints, which has no false negatives. Each hit is
expanded into its candidate windows, which are joined to the benchmark windows on fingerprint and
text. The result is therefore exact, and only candidate windows leave the task that read the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
)

from clinicstar.llm.support.arrays import (
    changes,
    to_struct_list_array,
    parent_indices,
    concat_ranges,
    mix64,
)
from clinicstar.llm.support.batches import Columns, map_chunks
from clinicstar.llm.support.tables import (
    DOC_KEY_SCHEMA,
    join_docs,
    select_keyed_texts,
    stored_result,
)
from clinicstar.llm.support.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    to_utf8_bytes,
)
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_NGRAM_SIZE = 6
# An 8 MB filter has a false positive rate of about 1% for a benchmark of two million words.
_FILTER_BITS = 2**26
_WINDOW_SCHEMA = "fingerprint long, length int, phrase binary"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the contaminated word positions and matching benchmark items for each row of ``docs``.

    Words are runs of letters and digits, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. The result has ``doc_id``,
    ``n_words``, ``hit_words`` (zero-based positions of the words covered by any matching window)
    and ``item_ids`` (distinct and sorted).

    Texts are never truncated; null and empty texts have no words. Duplicate documents each get a
    row, while duplicate items count once. An item with a null ID contributes to ``hit_words`` but
    not to ``item_ids``. Other columns are not read, so their names cannot collide.
    """
    screened, hits = _screen_and_match(docs, benchmark, window_words)
    return lookup(screened.drop("suspects"), stage(hits), ["doc"], "left").select(
        col("doc.id").alias("doc_id"),
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return join_docs(
        docs, _find_contaminated_keys(docs, benchmark, window_words), "anti"
    )


@stored_result
def _find_contaminated_keys(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    return _screen_and_match(docs, benchmark, window_words)[1].select("doc")


def _screen_and_match(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    items = benchmark.select("item_id", col("text").cast("string"))
    item_schema = f"item_id {items.schema[0].dataType.simpleString()}, {_WINDOW_SCHEMA}"
    extract_windows = partial(_extract_benchmark_windows, window_words=window_words)
    windows = stage(map_chunks(items, extract_windows, item_schema).distinct())
    lengths = {
        window_words,
        *(row.length for row in windows.select("length").distinct().collect()),
    }
    find_candidates = partial(
        _find_candidate_windows,
        lengths=sorted(lengths),
        known=_build_bitmap_filter(windows),
    )
    schema = f"doc {DOC_KEY_SCHEMA}, n_words long, suspects array<struct<start int, {_WINDOW_SCHEMA}>>"
    screened = stage(map_chunks(select_keyed_texts(docs), find_candidates, schema))

    candidates = screened.select("doc", inline("suspects"))
    positions = sequence("start", col("start") + col("length") - 1)
    hits = (
        lookup(candidates, windows, ["fingerprint", "length", "phrase"])
        .groupBy("doc")
        .agg(
            sort_array(array_distinct(flatten(collect_set(positions)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return screened, hits


def _window_min_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of ``length`` words."""
    ngram_size = min(_NGRAM_SIZE, length)
    min_hashes = ngram_hashes(word_hashes, ngram_size)
    for _ in range(length - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return min_hashes


def _extract_benchmark_windows(items: pa.RecordBatch, window_words: int) -> Columns:
    words = TokenizedTexts(to_utf8_bytes(items["text"]), ALPHANUMERIC)
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    item_indices = parent_indices(words.bounds)[starts]
    lengths = np.minimum(words.counts[item_indices], window_words)
    min_hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths):
        min_hashes[lengths == length] = _window_min_hashes(hashes, length)[
            starts[lengths == length]
        ]
    return {
        "item_id": items["item_id"].take(item_indices),
        "fingerprint": mix64(min_hashes),
        "length": lengths,
        "phrase": list(map(words.phrase, starts, lengths)),
    }


def _build_bitmap_filter(windows: DataFrame) -> np.ndarray:
    bit_index = pmod("fingerprint", lit(_FILTER_BITS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    buckets = windows.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[buckets[0].to_numpy()] = buckets[1].to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_windows(
    docs: pa.RecordBatch, lengths: list[int], known: np.ndarray
) -> Columns:
    words = TokenizedTexts(to_utf8_bytes(docs["text"]), ALPHANUMERIC)
    hashes, candidates_by_length = words.hashes(), []
    for length in lengths:
        min_hashes = _window_min_hashes(hashes, length)
        run_starts = np.flatnonzero(changes(min_hashes))
        bit_indices = mix64(min_hashes[run_starts]).view(np.int64) & (_FILTER_BITS - 1)
        is_hit = (known[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1
        starts = concat_ranges(
            run_starts[is_hit], np.diff(run_starts, append=len(min_hashes))[is_hit]
        )
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        starts = starts[starts + length <= text_ends]
        fingerprints = mix64(min_hashes[starts]).view(np.int64)
        candidates_by_length.append(
            [starts, fingerprints, np.full_like(starts, length)]
        )

    candidates = np.concatenate(candidates_by_length, axis=1)
    starts, fingerprints, window_lengths = candidates[:, np.argsort(candidates[0])]
    offsets = np.searchsorted(starts, words.bounds)
    return {
        "doc": docs["doc"],
        "n_words": words.counts,
        "suspects": to_struct_list_array(
            offsets,
            start=starts - words.bounds[parent_indices(offsets)],
            fingerprint=fingerprints,
            length=window_lengths,
            phrase=pa.array(
                list(map(words.phrase, starts, window_lengths)), pa.binary()
            ),
        ),
    }
