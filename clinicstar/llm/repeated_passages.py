"""Deduplicate passages across documents using compact windows (Peng et al., SIGMOD 2023).

A document's tokens are its five-word shingles. In the Cartesian tree over their hashes, each node
is the min-hash of all the subsequences that contain it and lie within its subtree. One *compact
window* therefore represents dozens of passages, and subtrees shorter than a passage are pruned.

The first pass pairs each window with the earliest window in the corpus that has the same min-hash,
which resolves copies in linear time. Where the intervals of such pairs overlap for enough hash
functions, both text ranges are fetched and their passages compared exactly. The earliest window may
be only a fragment or a less similar variant, so a second pass matches each unresolved passage
against all earlier windows that share any of its min-hashes, using an exact prefix filter.

No exact duplicate passage remains in two documents. Passages with similarity s share no min-hash
with probability (1 - s) ** trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clinicstar.llm.support.arrays import (
    lengths_to_offsets,
    changes,
    to_struct_list_array,
    parent_indices,
    concat_ranges,
    mix64,
    salt_hashes,
    segment_sums,
)
from clinicstar.llm.support.batches import (
    Columns,
    map_chunks,
    make_text_udf,
    sanitize_utf8,
)
from clinicstar.llm.support.tables import (
    DOC_KEY_SCHEMA,
    join_docs,
    select_keyed_texts,
    unique_column_name,
    stored_by_doc,
    stored_result,
)
from clinicstar.llm.support.words import TokenizedTexts, ngram_hashes, to_utf8_bytes
from clinicstar.operators.sizing import Limit
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.sources.scratch import stage

_SHINGLE_WORDS = 5
_WORD_CODE_DTYPE = np.dtype("<u4")
# A token's sort key packs its hash, pseudo-random bits that break ties evenly, and its position.
_PLACE_BITS, _TIE_BITS = 28, 8
_PASSAGE_BATCH_SIZE = 20_000
_POSTING_BATCH_SIZE = 64
_REMOVAL_SCHEMA = (
    "text string, removed_spans array<struct<start int, end int>>, removed_words long, "
    "repeated_words long"
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for detecting duplicate passages.

    Passages of ``words`` words are duplicates if the Jaccard similarity of their shingle sets is
    at least ``similarity``. They are compared if they collide on any of ``trees`` hash functions.
    Those that collide with the earliest window on at least ``votes`` of them are compared first.
    """

    words: int = 50
    similarity: float = 0.8
    trees: int = 4
    votes: int = 2

    @property
    def tokens(self) -> int:
        return self.words - _SHINGLE_WORDS + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds three columns: ``removed_spans`` lists the removed ranges as zero-based, end-exclusive word
    offsets, ``removed_words`` is their total length, and ``repeated_words`` also counts the first
    occurrences, which are kept. Words are split on ASCII whitespace, with A-Z lowercased. Text
    outside the removed spans is preserved byte for byte.

    Long texts are never truncated; null, empty and short texts are returned unchanged. Null ids
    sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text
    count as one document, and duplicates within a document are kept. Each input row produces one
    output row, and existing columns with the same names as the added ones are replaced.
    """
    df, result_col = _with_removal_result(docs, rule)
    return df.withColumns(
        {
            "text": coalesce(f"{result_col}.text", "text"),
            **{
                name: col(result_col)[name]
                for name in df.schema[result_col].dataType.names[1:]
            },
        }
    ).drop(result_col)


def drop_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows emptied by removal."""
    df, result_col = _with_removal_result(docs, rule)
    deduped_text = col(f"{result_col}.text")
    remaining = df.filter(deduped_text.isNull() | (deduped_text != ""))
    return remaining.withColumn("text", coalesce(deduped_text, "text")).drop(result_col)


def _with_removal_result(docs: DataFrame, rule: PassageRule) -> tuple[DataFrame, str]:
    result_col = unique_column_name(docs, "cut")
    df = join_docs(
        docs, _find_repeated_spans(docs, rule).toDF("doc", result_col), "left"
    )
    result = make_text_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(
        when(isnotnull(result_col), sanitize_utf8()), result_col
    )
    return df.withColumn(result_col, explode(array(result))), result_col


@stored_result
def _find_repeated_spans(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the repeated ``spans``, flagged with ``is_later``, for each ``doc`` that has any."""
    collisions = _find_collisions(docs, rule)
    encoded_docs = map_chunks(
        select_keyed_texts(docs), _encode_words, f"doc {DOC_KEY_SCHEMA}, codes binary"
    )
    with stored_by_doc(encoded_docs) as codes:
        verified = _verify_candidates(codes, _find_candidates(collisions, rule), rule)
        matches = _find_earliest_matches(
            codes, _find_unresolved_windows(collisions, verified, rule), rule
        )
        return _group_spans_by_doc(
            verified.unionByName(_expand_matches_to_spans(codes, matches, rule))
        )


def _encode_words(docs: pa.RecordBatch) -> Columns:
    """Encode each text as a sequence of 32-bit word hashes."""
    words = TokenizedTexts(to_utf8_bytes(docs["text"]))
    codes = words.hashes().astype(_WORD_CODE_DTYPE)
    encoded_texts = [
        codes[start:end].tobytes() for start, end in pairwise(words.bounds)
    ]
    return {"doc": docs["doc"], "codes": encoded_texts}


def _with_code_slices(codes: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each request the ``codes`` of the ``length`` words at ``start`` in its ``doc``."""
    code_size = _WORD_CODE_DTYPE.itemsize
    code_slice = substring(
        "codes", code_size * col("start") + 1, code_size * col("length")
    )
    # A sort-merge join reads each text once, regardless of how many requests reference it.
    return codes.hint("merge").join(requests, "doc").withColumn("codes", code_slice)


def _group_spans_by_doc(spans: DataFrame) -> DataFrame:
    span = struct("start", "end", "is_later")
    return spans.groupBy("doc").agg(collect_set(span).alias("spans"))


def cartesian_nodes(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Return each list's Cartesian tree nodes whose subtrees span at least ``min_width`` values.

    Each row is (subtree start, node position, subtree end). All trees are built together, one
    level at a time.
    """
    tie_breaks = mix64(concat_ranges(0, np.diff(offsets)).astype(np.uint64)) >> (
        64 - _TIE_BITS
    )
    ranks = hashes >> (_PLACE_BITS + _TIE_BITS) << _TIE_BITS | tie_breaks
    keys = np.append(
        ranks << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64), np.uint64(0)
    )
    nodes = [np.empty((0, 3), np.int64)]
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= min_width]):
        min_keys = np.minimum.reduceat(keys, subtrees.ravel())[::2]
        roots, (starts, ends) = (
            min_keys.astype(np.int64) & (2**_PLACE_BITS - 1),
            subtrees.T,
        )
        nodes.append(np.column_stack([starts, roots, ends]))
        subtrees = np.column_stack([starts, roots, roots + 1, ends]).reshape(-1, 2)
    return np.concatenate(nodes)


def _build_compact_windows(docs: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Compute each window's min-hash, ``centre``, and ``first`` and ``last`` passage start."""
    tokens, token_offsets = TokenizedTexts(to_utf8_bytes(docs["text"])).shingles(
        _SHINGLE_WORDS
    )
    nodes_by_tree = []
    for tree, multiplier in enumerate(
        mix64(np.arange(rule.trees, dtype=np.uint64)) | 1
    ):
        nodes = cartesian_nodes(tokens * multiplier, token_offsets, rule.tokens)
        nodes_by_tree.append(np.column_stack([nodes, np.full(len(nodes), tree)]))
    windows = np.concatenate(nodes_by_tree)
    starts, centres, ends, trees = windows[np.argsort(windows[:, 1])].T
    window_offsets = np.searchsorted(centres, token_offsets)
    doc_starts = token_offsets[parent_indices(window_offsets)]
    return {
        "doc": docs["doc"],
        "windows": to_struct_list_array(
            window_offsets,
            min_hash=salt_hashes(tokens[centres], trees).view(np.int64),
            tree=trees,
            centre=centres - doc_starts,
            first=np.maximum(starts, centres - rule.tokens + 1) - doc_starts,
            last=np.minimum(centres, ends - rule.tokens) - doc_starts,
        ),
    }


@stored_result
def _find_collisions(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows that share a min-hash, with the earliest of each group as ``origin``."""
    window_schema = "struct<min_hash long, tree int, centre int, first int, last int>"
    build_windows = partial(_build_compact_windows, rule=rule)
    staged = stage(
        map_chunks(
            select_keyed_texts(docs),
            build_windows,
            f"doc {DOC_KEY_SCHEMA}, windows array<{window_schema}>",
        )
    )
    hot_groups = find_hot_groups(
        staged.select(explode("windows.min_hash").alias("key")), ["key"]
    )
    windows = staged.select("doc", inline("windows"))
    position_cols = ["doc", "centre"]

    def find_in_single_pass(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("min_hash").orderBy(*position_cols)
        full_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        origin = struct(
            *(F.first(name).over(full_frame).alias(name) for name in position_cols)
        )
        new_cols = {"origin": origin, "holders": count("*").over(full_frame)}
        return df.withColumns(new_cols).filter("holders > 1").drop("holders")

    if not hot_groups:
        return find_in_single_pass(windows)
    marked = hot_groups.mark(windows, ["min_hash"])
    skewed = stage(marked.filter("_pieces > 1").drop("_pieces"))
    origins = stage(
        skewed.groupBy("min_hash").agg(F.min(struct(*position_cols)).alias("origin"))
    )
    non_skewed = find_in_single_pass(marked.filter("_pieces = 1").drop("_pieces"))
    return non_skewed.unionByName(lookup(skewed, origins, ["min_hash"], hot=hot_groups))


def _find_candidates(collisions: DataFrame, rule: PassageRule) -> DataFrame:
    """Find ranges of ``doc`` that align with ``source`` at the same ``shift`` in enough trees.

    A single sweep over the sorted intervals counts the trees that cover each start position and
    merges nearby intervals into candidate ranges.
    """
    pair_keys = ["doc", "source", "shift"]
    window_spec = Window.partitionBy(*pair_keys).orderBy("first", "tree")
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    first, last = col("first"), col("last")
    max_ends = (
        F.max(when(col("tree") == t, last)).over(running_frame)
        for t in range(rule.trees)
    )
    votes = sum(when(max_end >= first, 1).otherwise(0) for max_end in max_ends)
    is_new = first > F.max(last).over(preceding_frame) + 2 * rule.words
    return (
        collisions.filter("doc != origin.doc")
        .withColumns(
            {"source": col("origin.doc"), "shift": expr("origin.centre - centre")}
        )
        .withColumns({"votes": votes, "is_new": is_new})
        .withColumn("stretch", count_if("is_new").over(running_frame))
        .groupBy(*pair_keys, "stretch")
        .agg(*_pad_range(F.min(first), F.max(last), rule), F.max("votes"))
        .toDF(*pair_keys, "stretch", "start", "length", "votes")
        .filter(col("votes") >= rule.votes)
        .drop("stretch", "votes")
    )


def _pad_range(first: Column, last: Column, rule: PassageRule) -> tuple[Column, Column]:
    """Pad a range by one passage per side so verification can find the duplicate's boundaries."""
    start = greatest(first - rule.words, -col("shift"), lit(0))
    return start.alias("start"), (last + 2 * rule.words - start).alias("length")


@stored_result
def _verify_candidates(
    codes: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Join only the two code slices that each candidate needs, and compare their passages."""
    join_keys = ["source", "source_start", "length"]
    requests = stage(candidates).withColumn("source_start", expr("start + shift"))
    later = _with_code_slices(codes, requests).withColumnRenamed("codes", "later")
    source_requests = (
        requests.select(join_keys).distinct().toDF("doc", "start", "length")
    )
    earlier = (
        _with_code_slices(codes, source_requests)
        .select(*source_requests.columns, "codes")
        .toDF(*join_keys, "earlier")
    )
    pairs = lookup(
        later,
        earlier,
        join_keys,
        hot=find_hot_groups(requests, join_keys),
        deal_by="doc",
    )
    span_schema = f"doc {DOC_KEY_SCHEMA}, start int, end int, is_later boolean"
    return map_chunks(
        pairs, partial(_verify_batch, rule=rule), span_schema, bulk="later"
    )


def _verify_batch(pairs: pa.RecordBatch, rule: PassageRule) -> Columns:
    sides = pairs["later"].to_pylist(), pairs["earlier"].to_pylist()
    sizes = [
        min(len(later), len(earlier)) for later, earlier in zip(*sides, strict=True)
    ]
    offsets = lengths_to_offsets(sizes) // _WORD_CODE_DTYPE.itemsize
    pair_idx = parent_indices(offsets)

    def hash_shingles(side: list[bytes]) -> np.ndarray:
        codes = b"".join(
            code_slice[:size] for code_slice, size in zip(side, sizes, strict=True)
        )
        return ngram_hashes(
            mix64(salt_hashes(np.frombuffer(codes, _WORD_CODE_DTYPE), pair_idx)),
            _SHINGLE_WORDS,
        )

    passages = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - rule.words + 1, 0)
    )
    starts, ends = _find_similar_spans(*map(hash_shingles, sides), passages, rule)
    matched = pairs.take(pair_idx[starts])
    later_shifts = matched["start"].to_numpy() - offsets[pair_idx[starts]]
    shifts = np.concatenate([later_shifts, later_shifts + matched["shift"].to_numpy()])
    return {
        "doc": pa.concat_arrays([matched["doc"], matched["source"]]),
        "start": np.tile(starts, 2) + shifts,
        "end": np.tile(ends, 2) + shifts,
        "is_later": np.repeat([True, False], len(starts)),
    }


def _find_similar_spans(
    left: np.ndarray, right: np.ndarray, passages: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans covered by similar passages, trimming unshared words at both ends."""

    def count_per_passage(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[passages + rule.tokens] - prefix_sums[passages]

    differs = left != right
    is_shared = ~differs
    is_shared[differs] = np.isin(left[differs], right[differs])
    is_similar = count_per_passage(differs) == 0
    has_min_overlap = count_per_passage(is_shared) >= rule.similarity * rule.tokens
    to_verify = np.flatnonzero(has_min_overlap & ~is_similar)
    for start in range(0, len(to_verify), _PASSAGE_BATCH_SIZE):
        chunk = to_verify[start : start + _PASSAGE_BATCH_SIZE]
        rows = (
            sliding_window_view(side, rule.tokens)[passages[chunk]]
            for side in (left, right)
        )
        is_similar[chunk] = _jaccard(*rows) >= rule.similarity

    similar = passages[is_similar]
    is_covered = _coverage_mask(similar, similar + rule.tokens, len(left))
    positions = np.flatnonzero(is_covered & is_shared)
    is_run_start = changes(np.cumsum(changes(is_covered))[positions])
    starts = positions[is_run_start]
    ends = positions[np.roll(is_run_start, -1)] + _SHINGLE_WORDS
    has_min_length = ends - starts >= rule.words
    return starts[has_min_length], ends[has_min_length]


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_sizes = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_sizes) / union_sizes


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size)[:size] for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0


def _with_unresolved_range(
    collisions: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add ``sought``: each window's ``first`` and ``last`` passage not yet marked for removal."""
    passages = struct(
        col("start").alias("first"), (col("end") - rule.words).alias("last")
    )
    mirrored = struct((-passages.last).alias("first"), (-passages.first).alias("last"))
    removed_ranges = stage(
        verified.filter("is_later")
        .groupBy("doc")
        .agg(*(sort_array(collect_set(interval)) for interval in (passages, mirrored)))
        .toDF("doc", "cuts", "mirrored_cuts")
    )

    def skip_range(start: Column, removed: Column) -> Column:
        return when(
            start.between(removed.first, removed.last), removed.last + 1
        ).otherwise(start)

    unresolved_range = struct(
        coalesce(aggregate("cuts", col("first"), skip_range), "first").alias("first"),
        coalesce(-aggregate("mirrored_cuts", -col("last"), skip_range), "last").alias(
            "last"
        ),
    )
    base_cols = ["min_hash", "doc", "first", "last"]
    windows = collisions.selectExpr(*base_cols, "doc != origin.doc AS is_later")
    return (
        lookup(windows, removed_ranges, ["doc"], "left")
        .withColumn("uncut", unresolved_range)
        .selectExpr(
            *base_cols, "if(is_later AND uncut.first <= last, uncut, NULL) AS sought"
        )
    )


@stored_result
def _find_unresolved_windows(
    collisions: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return windows with unresolved passages and all earlier windows with the same min-hash.

    The query windows and the windows to search are hashed into buckets of bounded size. Each pair
    of buckets maps to one of the ``tiles``, so no task has to load every window of a hot min-hash.
    """
    windows = stage(_with_unresolved_range(collisions, verified, rule))
    is_query = isnotnull("sought.first")
    rows_per_bucket = max(Limit.HOT_GROUP_ROWS.of(collisions.sparkSession) // 4, 1)
    group_stats = stage(
        windows.groupBy("min_hash")
        .agg(
            F.max(when(is_query, col("doc"))).alias("latest"),
            ceil(count("*") / rows_per_bucket).alias("holder_parts"),
            ceil(count_if(is_query) / rows_per_bucket).alias("seeker_parts"),
        )
        .filter("seeker_parts > 0")
    )

    def assign_tiles(count_col: str, other_count_col: str) -> Column:
        def make_tile_id(other_bucket: Column) -> Column:
            buckets = {
                count_col: pmod(xxhash64("doc", "first"), count_col),
                other_count_col: other_bucket,
            }
            return xxhash64(
                "min_hash", buckets["holder_parts"], buckets["seeker_parts"]
            )

        return transform(sequence(lit(0), col(other_count_col) - 1), make_tile_id)

    index_tiles = assign_tiles("holder_parts", "seeker_parts")
    query_tiles = assign_tiles("seeker_parts", "holder_parts")
    bucketed_tiles = when(is_query, array_union(index_tiles, query_tiles)).otherwise(
        index_tiles
    )
    is_single_bucket = col("holder_parts") == 1
    return (
        lookup(windows, group_stats, ["min_hash"])
        .filter(is_query | expr("doc < latest"))
        .select(
            "doc",
            col("first").alias("start"),
            (expr("last - first") + rule.words).alias("length"),
            zeroifnull(expr("sought.first - first")).alias("skipped"),
            zeroifnull(expr("sought.last - sought.first + 1")).alias("sought"),
            when(is_single_bucket, array("min_hash"))
            .otherwise(bucketed_tiles)
            .alias("tiles"),
        )
    )


@stored_result
def _find_earliest_matches(
    codes: DataFrame, windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return runs of overlapping passages (``first`` to ``last``) with their earliest match."""
    window = struct("doc", "start", "skipped", "sought", "codes")
    tiles = (
        _with_code_slices(codes, windows)
        .select(explode("tiles").alias("tile"), window.alias("window"))
        .repartition("tile")
        .groupBy("tile")
        .agg(sort_array(collect_list("window")).alias("windows"))
    )
    schema = f"doc {DOC_KEY_SCHEMA}, start int, source {DOC_KEY_SCHEMA}, shift int"
    return (
        map_chunks(tiles, partial(_search, rule=rule), schema, bulk="windows")
        .groupBy("doc", "start")
        .agg(F.min(struct("source", "shift")).alias("match"))
        .select(
            "doc", "start", "match.*", floor(col("start") / rule.words).alias("run")
        )
        .groupBy("doc", "source", "shift", "run")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .drop("run")
    )


def _expand_matches_to_spans(
    codes: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return spans for both sides of each match, plus the full duplicate spans containing them."""
    first, last = col("first"), col("last")

    def select_spans(doc_col: str, shift: Column, is_later: bool) -> DataFrame:
        spans = matches.select(
            doc_col, first + shift, last + shift + rule.words, lit(is_later)
        )
        return spans.toDF("doc", "start", "end", "is_later")

    candidates = matches.select(
        "doc", "source", "shift", *_pad_range(first, last, rule)
    )
    matched = select_spans("doc", lit(0), True).unionByName(
        select_spans("source", col("shift"), False)
    )
    return matched.unionByName(_verify_candidates(codes, candidates, rule))


def _window_tokens(
    windows: pa.StructArray, tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' token hashes, salted by tile, and their list offsets."""
    code_slices = windows.field("codes").to_pylist()
    word_offsets = (
        lengths_to_offsets(list(map(len, code_slices))) // _WORD_CODE_DTYPE.itemsize
    )
    codes = salt_hashes(
        np.frombuffer(b"".join(code_slices), _WORD_CODE_DTYPE),
        tile.repeat(np.diff(word_offsets)),
    )
    lengths = np.diff(word_offsets) - _SHINGLE_WORDS + 1
    tokens = ngram_hashes(mix64(codes), _SHINGLE_WORDS)[
        concat_ranges(word_offsets[:-1], lengths)
    ]
    return tokens, lengths_to_offsets(lengths)


def may_repeat(
    tokens: np.ndarray, offsets: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Flag the lists that contain a passage with enough repeated tokens to have a match.

    Most windows share only a common phrase. Tokens are counted by hash bucket, so this prefilter
    can produce false positives but no false negatives.
    """
    buckets = (tokens >> np.uint64(63 - len(tokens).bit_length())).view(np.int64)
    cumulative_repeats = lengths_to_offsets((np.bincount(buckets) > 1)[buckets])
    passage_counts = np.diff(offsets) - rule.tokens + 1
    passages = concat_ranges(offsets[:-1], passage_counts)
    repeat_ratios = (
        cumulative_repeats[passages + rule.tokens] - cumulative_repeats[passages]
    ) / rule.tokens
    return (
        segment_sums(
            repeat_ratios >= rule.similarity, lengths_to_offsets(passage_counts)
        )
        > 0
    )


def _search(tiles: pa.RecordBatch, rule: PassageRule) -> Columns:
    windows, tile = (
        tiles["windows"].flatten(),
        tiles["windows"].value_parent_indices().to_numpy(),
    )
    is_candidate = may_repeat(*_window_tokens(windows, tile), rule)
    if not is_candidate.any():
        return dict.fromkeys(["doc", "start", "source", "shift"], [])
    windows = windows.filter(is_candidate)
    index = _PassageIndex(windows, np.cumsum(changes(tile[is_candidate])) - 1, rule)
    skip_counts, query_counts, starts = (
        windows.field(n).to_numpy() for n in ("skipped", "sought", "start")
    )
    positions = index.matches(
        concat_ranges(index.bounds[:-1] + skip_counts, query_counts)
    )
    window_ids = index.window[positions]
    query_starts, source_starts = (
        positions - index.bounds[window_ids] + starts[window_ids]
    )
    doc, source = (windows.field("doc").take(side) for side in window_ids)
    return {
        "doc": doc,
        "start": query_starts,
        "source": source,
        "shift": source_starts - query_starts,
    }


class _PassageIndex:
    """Inverted index over the tokens of windows sorted by tile and document.

    A passage is identified by the position of its first token. A match must contain the passage's
    first and last tokens. Otherwise the shared span is shorter than a passage, and the match would
    end the search without removing anything.
    """

    def __init__(self, windows: pa.StructArray, tile: np.ndarray, rule: PassageRule):
        self.rule = rule
        tokens, self.bounds = _window_tokens(windows, tile)
        self.lengths = np.diff(self.bounds)
        self.window = parent_indices(self.bounds)

        doc_keys = (
            key.cast("int64").fill_null(0).to_numpy()
            for key in windows.field("doc").flatten()
        )
        is_doc_start = np.any([changes(key) for key in (tile, *doc_keys)], axis=0)
        self.doc_begins = np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1]

        # Distance to each token's previous occurrence, or one passage length if there is none.
        order = np.argsort(tokens, kind="stable")
        is_new = changes(tokens[order])
        self.gaps = np.empty(len(tokens), np.int64)
        self.gaps[order] = np.where(is_new, rule.tokens, np.diff(order, prepend=0))
        self.sizes = self._over_set(np.ones(len(tokens), np.int32))
        self.sets = self._over_set(tokens)

        # ``sources`` holds the first passage per token set, as only it can be an earliest match.
        passages = concat_ranges(self.bounds[:-1], self.lengths - rule.tokens + 1)
        self.sources = np.sort(
            passages[np.unique(self.sets[passages], return_index=True)[1]]
        )
        self.source_bounds = np.searchsorted(self.sources, self.bounds)
        self.source_counts = np.diff(self.source_bounds)
        self.smallest = np.full(len(windows), rule.tokens)
        np.minimum.at(self.smallest, self.window[passages], self.sizes[passages])
        tile_min_sizes = np.minimum.reduceat(
            self.smallest, np.flatnonzero(changes(tile))
        )
        self.needed = self._least_overlap(self.sizes, tile_min_sizes[tile[self.window]])

        # The posting list of token i starts at ``holders[listed[i]]``, earliest window first.
        window_ids = self.window[order]
        is_posting = (is_new | changes(window_ids)) & (
            self.source_counts[window_ids] > 0
        )
        cumulative_postings = np.cumsum(is_posting)
        self.holders = window_ids[is_posting]
        self.listed = cumulative_postings[is_new] - 1
        self.tokens, self.held_so_far = np.empty((2, len(tokens)), np.int32)
        self.tokens[order] = np.cumsum(is_new) - 1
        self.held_so_far[order] = cumulative_postings - self.listed[self.tokens[order]]
        self.rows = sliding_window_view(self.tokens, rule.tokens)
        self._column = np.zeros(len(self.listed), np.int64)

    def matches(self, passages: np.ndarray) -> np.ndarray:
        """Return a 2 x n array of matched passages and their first match in an earlier document."""
        passages = self._promising(passages)[::-1]
        # Passages with the same token set and end tokens share matches, so query only the latest.
        signatures = self.sets[passages]
        for end in (0, -1):
            signatures = mix64(salt_hashes(signatures, self.rows[passages, end]))
        _, latest_idx, inverse = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        queries = np.sort(passages[latest_idx])
        earliest = np.arange(len(self.tokens))
        for start, end in pairwise(
            [*np.flatnonzero(changes(self.window[queries])), len(queries)]
        ):
            for matched, sources in self._earliest_matches(queries[start:end]):
                earliest[matched] = sources
        pairs = np.stack([passages, earliest[passages[latest_idx[inverse]]]])
        return pairs[:, self.window[pairs[1]] < self.doc_begins[self.window[passages]]]

    def _promising(self, passages: np.ndarray) -> np.ndarray:
        """Keep passages with both end tokens and enough overlap in earlier documents combined."""
        seen_earlier = (
            self.holders[self.listed[self.tokens]] < self.doc_begins[self.window]
        )
        has_min_overlap = (
            self._over_set(seen_earlier.astype(np.int32))[passages]
            >= self.needed[passages]
        )
        return passages[
            has_min_overlap
            & seen_earlier[passages]
            & seen_earlier[passages + self.rule.tokens - 1]
        ]

    def _earliest_matches(self, passages: np.ndarray) -> Iterator[np.ndarray]:
        """Yield 2 x n arrays of a window's passages and their first match in earlier documents."""
        window_ids = self._prefix_holders(passages)
        batch_size = _POSTING_BATCH_SIZE
        while len(passages) and len(window_ids):
            passage_idx, candidates = self._overlapping(
                passages, window_ids[:batch_size]
            )
            is_unmatched, ranks = np.ones(len(passages), bool), concat_ranges(
                0, np.bincount(passage_idx)
            )
            while len(passage_idx):
                in_batch = ranks <= min(4 * ranks[0], ranks[0] + _POSTING_BATCH_SIZE)
                matches = self._compare(
                    passages[passage_idx[in_batch]], candidates[in_batch]
                )
                yield matches
                is_unmatched[np.searchsorted(passages, matches[0])] = False
                passage_idx, candidates, ranks = (
                    values[~in_batch & is_unmatched[passage_idx]]
                    for values in (passage_idx, candidates, ranks)
                )
            passages = passages[is_unmatched]
            window_ids = window_ids[batch_size:]
            batch_size = 8 * batch_size

    def _over_set(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the distinct tokens of the passage starting at each position."""
        starts = np.arange(len(values)) - np.minimum(self.gaps, self.rule.tokens) + 1
        deltas = np.zeros_like(values)
        np.add.at(deltas, np.maximum(starts, 0), values)
        deltas[1:] -= values[:-1]
        return np.cumsum(deltas, dtype=values.dtype)

    def _least_overlap(self, sizes: np.ndarray, min_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of ``sizes`` to match sets of ``min_sizes`` or more."""
        union_sizes = np.maximum(
            sizes, (sizes + min_sizes) / (1 + self.rule.similarity)
        )
        return np.ceil(self.rule.similarity * union_sizes - 1e-9)

    def _prefix_holders(self, passages: np.ndarray) -> np.ndarray:
        """Return the windows of earlier documents that pass the prefix filter.

        A match missing at most n of a passage's tokens must contain one of its n + 1 rarest.
        """
        offsets = np.arange(self.rule.tokens)
        positions = passages[:, None] + offsets
        frequencies = np.where(
            self.gaps[positions] > offsets,
            self.held_so_far[positions],
            len(self.tokens),
        )
        max_missing = self.sizes[passages] - self.needed[passages]
        prefix = np.unique(
            (passages[:, None] + np.argsort(frequencies))[
                offsets <= max_missing[:, None]
            ]
        )
        window_ids = self.holders[
            concat_ranges(self.listed[self.tokens[prefix]], self.held_so_far[prefix])
        ]
        is_candidate = np.zeros(len(self.lengths), bool)
        is_candidate[window_ids] = True
        return np.flatnonzero(is_candidate[: self.doc_begins[self.window[passages[0]]]])

    def _overlapping(
        self, passages: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair indices into ``passages`` with windows having both end tokens and enough overlap."""
        tokens = self.tokens[passages[0] : passages[-1] + self.rule.tokens]
        self._column[tokens] = np.arange(1, len(tokens) + 1)
        passage_cols = self._column[self.rows[passages]]
        lengths = self.lengths[window_ids]
        window_cols = self._column[
            self.tokens[concat_ranges(self.bounds[window_ids], lengths)]
        ]
        self._column[tokens] = 0
        window_matrix = np.zeros((len(tokens) + 1, len(window_ids)), np.float32)
        window_matrix[window_cols, np.repeat(np.arange(len(window_ids)), lengths)] = 1
        passage_matrix = np.zeros((len(passages), len(window_matrix)), np.float32)
        passage_matrix[np.arange(len(passages))[:, None], passage_cols] = 1
        overlaps = (
            passage_matrix
            @ window_matrix
            * window_matrix[passage_cols[:, 0]]
            * window_matrix[passage_cols[:, -1]]
        )
        min_overlaps = self._least_overlap(
            self.sizes[passages, None], self.smallest[window_ids]
        )
        passage_idx, window_idx = np.nonzero(overlaps >= np.maximum(min_overlaps, 1))
        return passage_idx, window_ids[window_idx]

    def _compare(self, passages: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Compare each passage with those in its paired window and keep the first match."""
        counts = self.source_counts[window_ids]
        sources = self.sources[concat_ranges(self.source_bounds[window_ids], counts)]
        pairs = np.stack([np.repeat(passages, counts), sources])
        sizes = self.sizes[pairs]
        pairs = pairs[:, sizes.min(axis=0) / sizes.max(axis=0) >= self.rule.similarity]
        for end in (0, -1):
            pairs = pairs[
                :, (self.rows[pairs[0], end, None] == self.rows[pairs[1]]).any(axis=1)
            ]
        pairs = pairs[:, _jaccard(*self.rows[pairs]) >= self.rule.similarity]
        return pairs[:, changes(pairs[0])]


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans and their trailing whitespace (leading, if the span ends the text)."""
    words = TokenizedTexts([text])
    parts = []
    cursor = 0
    offsets = np.append(words.starts - 1, len(text))
    for start, end in spans:
        parts.append(text[cursor : offsets[start]])
        cursor = offsets[end]
    remaining = b"".join(parts) + text[cursor:]
    return remaining.rstrip() if cursor == len(text) else remaining


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> Columns:
    """Return the deduplicated texts (null where unchanged) and their removal statistics."""
    spans_by_doc = [doc_spans or [] for doc_spans in spans.to_pylist()]
    removals_by_doc = [
        _merge_spans([span for span in doc_spans if span["is_later"]])
        for doc_spans in spans_by_doc
    ]
    texts_with_removals = zip(to_utf8_bytes(texts), removals_by_doc, strict=True)
    return {
        "text": [
            _remove_spans(text, removals) if removals else None
            for text, removals in texts_with_removals
        ],
        "removed_spans": removals_by_doc,
        "removed_words": [
            sum(end - start for start, end in removals) for removals in removals_by_doc
        ],
        "repeated_words": [
            sum(end - start for start, end in _merge_spans(doc_spans))
            for doc_spans in spans_by_doc
        ],
    }
