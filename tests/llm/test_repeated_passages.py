"""Test substring deduplication against handcrafted duplicates and a brute-force reference."""

import random
from collections import Counter, defaultdict

import numpy as np

from clinicstar.llm.queries import deduplicated_passages
from clinicstar.llm.repeated_passages import (
    PassageRule,
    cartesian_nodes,
    drop_repeated_passages,
    may_repeat,
    remove_repeated_passages,
)
from clinicstar.llm.support.tables import select_keyed_texts, stored_by_doc
from tests.llm.corpus import (
    make_documents,
    replace_words,
    random_text,
    ngrams,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows


def pad_with_unique_words(seed: int, passage: str) -> str:
    """Add a unique 30-word prefix and 20-word suffix to the passage."""
    return " ".join(
        filter(
            None,
            [random_text(f"head{seed}", 30), passage, random_text(f"tail{seed}", 20)],
        )
    )


def get_removed_spans(spark, texts: list[str]) -> list[list[tuple]]:
    result = remove_repeated_passages(make_documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [
        list(map(tuple, spans)) for (spans,) in collect_rows(result, "removed_spans")
    ]


def test_cartesian_nodes_match_recursive_definition():
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)

    def build_nodes(start: int, end: int) -> list[list[int]]:
        if end - start < 10:
            return []
        root = start + int(hashes[start:end].argmin())
        return [
            [start, root, end],
            *build_nodes(start, root),
            *build_nodes(root + 1, end),
        ]

    actual = cartesian_nodes(hashes, np.array([0, 400, 400, 409, 900]), 10)
    assert sorted(actual.tolist()) == sorted(
        build_nodes(0, 400) + build_nodes(409, 900)
    )


def test_prefilter_skips_windows_sharing_only_one_shingle():
    windows = np.random.default_rng(0).integers(2**64, size=(100, 46), dtype=np.uint64)
    windows[:, 20] = windows[0, 20]
    windows[7, :41] = windows[3, 5:]
    is_candidate = may_repeat(windows.ravel(), 46 * np.arange(101), PassageRule())
    assert np.flatnonzero(is_candidate).tolist() == [3, 7]


def test_stored_by_doc_avoids_extra_shuffle_on_join(spark, capsys):
    texts = select_keyed_texts(make_documents(spark, [(1, "a"), (1, "a"), (None, "b")]))
    with stored_by_doc(texts) as stored:
        joined = stored.hint("merge").join(texts.select("doc"), "doc")
        joined.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert sorted(collect_rows(joined, "text")) == [("a",), ("a",), ("b",)]


def test_removes_later_occurrences_and_preserves_other_text(spark, either_size):
    passage = random_text(1, 50)
    too_short = random_text(2, 49)
    long_text = random_text(3, 100_000)
    reformatted = "\n ".join(passage.upper().split())
    texts = [pad_with_unique_words(seed, passage) for seed in range(30)] + [
        f"Kept,\tas  it is:\n{reformatted}\nand this. ",
        f"{long_text} {passage}\n",
        passage,
        pad_with_unique_words(40, too_short),
        pad_with_unique_words(41, too_short),
        f"{random_text(4, 60)} {random_text(4, 60)}",
    ]
    expected = [
        (texts[0], 0, 50),
        *((pad_with_unique_words(seed, ""), 50, 50) for seed in range(1, 30)),
    ]
    expected += [
        (text, 50, 50) for text in ("Kept,\tas  it is:\nand this. ", long_text, "")
    ]
    expected += [(text, 0, 0) for text in texts[-3:]]
    result = remove_repeated_passages(make_documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert collect_rows(result, "text", "removed_words", "repeated_words") == expected


def test_removes_near_duplicates_only_above_similarity_threshold(spark):
    passage = random_text(1, 300)
    other = random_text(2, 300)
    # Neither variant has 50 consecutive unchanged words.
    similar = replace_words(passage, range(49, 299, 50))
    dissimilar = replace_words(other, range(5, 300, 15))
    texts = [
        pad_with_unique_words(seed, text)
        for seed, text in enumerate([passage, similar, other, dissimilar])
    ]
    assert get_removed_spans(spark, texts) == [[], [(30, 330)], [], []]


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    words = random_text(1, 60).split()
    fragments = [" ".join(words[start : start + 12]) for start in range(0, 54, 6)]
    passages = [
        *fragments,
        " ".join(words),
        " ".join(words),
        "same " * 3_000,
        "same " * 2_000,
    ]
    texts = [
        pad_with_unique_words(seed, passage) for seed, passage in enumerate(passages)
    ]
    assert get_removed_spans(spark, texts) == [[]] * 10 + [
        [(30, 90)],
        [],
        [(30, 2_030)],
    ]


def test_earlier_fragments_do_not_mask_near_duplicate(spark, either_size):
    passage = random_text(1, 60)
    words = passage.split()
    fragments = [words[start : start + 12] for start in range(0, 54, 6)] + [
        words[:49],
        words[11:],
    ]
    passages = [*map(" ".join, fragments), passage, replace_words(passage, [30])]
    texts = [
        pad_with_unique_words(seed, passage) for seed, passage in enumerate(passages)
    ]
    assert get_removed_spans(spark, texts) == [[]] * 12 + [[(30, 90)]]


def find_near_duplicate_words(texts: list[str]) -> tuple[set, set]:
    """Find words in 50-word passages with Jaccard similarity >= 0.8 to one in an earlier document.

    Return two sets of (document, word position) pairs. The first requires the passage's first and
    last shingles to occur in the earlier passage; the second includes every match.
    """
    inverted_index = defaultdict(list)
    anchored_matches = set()
    all_matches = set()
    for doc_id, text in enumerate(texts):
        shingles = ngrams(tokenize(text), 5)
        passages = [
            frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        ]
        for start, passage in enumerate(passages):
            for candidate, overlap in Counter(
                p for shingle in passage for p in inverted_index[shingle]
            ).items():
                if overlap / (len(passage) + len(candidate) - overlap) >= 0.8:
                    positions = [(doc_id, pos) for pos in range(start, start + 50)]
                    all_matches.update(positions)
                    if {shingles[start], shingles[start + 45]} <= candidate:
                        anchored_matches.update(positions)
        for passage in set(passages):
            if passage not in inverted_index[next(iter(passage))]:
                for shingle in passage:
                    inverted_index[shingle].append(passage)
    return anchored_matches, all_matches


def test_near_duplicates_after_fragments_and_dissimilar_variants_match_brute_force(
    spark,
):
    rng, passages = random.Random(0), []
    for seed in range(40):
        size = rng.randint(55, 140)
        passage = random_text(seed, size)
        words = passage.split()
        if seed % 2:
            passages += [
                " ".join(words[start : start + 20]) for start in range(0, size, 14)
            ]
        passages += [
            replace_words(passage, range(offset, size, 18), "loose")
            for offset in (2, 11)
        ]
        for version in range(3):
            passage = replace_words(passage, [rng.randrange(size)], version)
            passages.append(passage)
        shortened = passage.split()
        del shortened[rng.randrange(size)]
        passages.append(" ".join(shortened))
    texts = [
        pad_with_unique_words(seed, passage) for seed, passage in enumerate(passages)
    ]
    doc_spans = enumerate(get_removed_spans(spark, texts))
    removed = {
        (doc_id, pos)
        for doc_id, spans in doc_spans
        for span in spans
        for pos in range(*span)
    }
    anchored_matches, all_matches = find_near_duplicate_words(texts)
    print(
        f"{len(removed & anchored_matches)} of {len(anchored_matches)} repeated words are cut"
    )
    assert len(removed & anchored_matches) >= 0.99 * len(anchored_matches) > 0
    assert removed <= all_matches


def test_handles_nulls_blanks_duplicate_rows_and_conflicting_columns(spark):
    passage = random_text(1, 70)
    first_text = pad_with_unique_words(1, passage)
    null_id_text = pad_with_unique_words(2, passage)
    rows = [
        (5, first_text),
        (5, first_text),
        (None, null_id_text),
        (6, passage),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "cut", "spans", "removed_words"
    )
    result = drop_repeated_passages(docs)
    assert result.columns == docs.columns
    expected = [
        (5, first_text),
        (5, first_text),
        (None, pad_with_unique_words(2, "")),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "cut"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_query_removes_all_repeated_passages_and_keeps_unique_ones(spark, medium_dir):
    results = {
        row.doc_id: row for row in deduplicated_passages(spark, medium_dir).collect()
    }
    first_doc_by_ngram: dict[tuple, int] = {}
    for row in sorted(
        read_parquet_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        doc_id, words, repeated_positions = (
            row["doc_id"],
            tokenize(row["text"]),
            defaultdict(set),
        )
        for length in (5, 50):
            for start, ngram in enumerate(ngrams(words, length)):
                if (
                    len(ngram) == length
                    and first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id
                ):
                    repeated_positions[length].update(range(start, start + length))
        spans = [set(range(*span)) for span in results[doc_id].removed_spans]
        removed = set().union(*spans)
        assert repeated_positions[50] <= removed
        assert all(
            len(span & repeated_positions[5]) >= 0.9 * len(span) >= 45 for span in spans
        )
        remaining = [word for pos, word in enumerate(words) if pos not in removed]
        assert tokenize(results[doc_id].text) == remaining
