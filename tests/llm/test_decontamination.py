"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
from collections import defaultdict

from clinicstar.llm import decontamination
from clinicstar.llm.decontamination import drop_contaminated, find_contamination
from clinicstar.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    make_documents,
    random_text,
    ngrams,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows, table

QUESTION = random_text("question", 25).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:17])),
    (9, " ".join(QUESTION[5:17])),
    (3, "Straße nach Köln?"),
    (4, "solitary"),
    (5, random_text("eight", 8)),
    (6, "la " * 12),
    (None, "nameless item"),
    (7, None),
    (8, "?!"),
]
DOCS = [
    *(
        (start, "x " + ", ".join(QUESTION[start : start + 10]).upper())
        for start in range(16)
    ),
    (20, " ".join(QUESTION[:9])),
    (21, " ".join(QUESTION[9:18])),
    (22, "STRAßE-nach_Köln, STRASSE nach KÖLN"),
    (23, f"{random_text('long', 100_000)} {' '.join(QUESTION)} solitary"),
    (24, f"a {random_text('eight', 8)} b {random_text('eight', 7)}"),
    (25, "la " * 30),
    (25, "la " * 30),
    (25, "la " * 9),
    (None, "a nameless item"),
    (26, None),
    (27, ""),
]


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text, ALPHANUMERIC_WORD), 10):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text, ALPHANUMERIC_WORD)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, doc_ngram in enumerate(ngrams(words, length)):
                if doc_ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + len(doc_ngram)))
                    matched_ids |= item_ids_by_ngram[doc_ngram] - {None}
        results.append((doc_id, len(words), sorted(hit_positions), sorted(matched_ids)))
    return results


def make_benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        table(spark, "item_id long, text string", items), "doc_id", "length"
    )


def test_contamination_matches_brute_force(spark, either_size):
    docs = with_conflicting_columns(make_documents(spark, DOCS), "n_words", "item_id")
    result = find_contamination(docs, make_benchmark(spark, ITEMS))
    assert_same_rows(collect_rows(result), brute_force_contamination(DOCS, ITEMS))


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_BITS", 64)
    items = [*ITEMS, (11, random_text("filler", 2_000))]
    docs = [row for row in DOCS if row[0] != 23]
    result = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items)
    )
    assert_same_rows(collect_rows(result), brute_force_contamination(docs, items))


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_conflicting_columns(make_documents(spark, DOCS))
    decontaminated = drop_contaminated(docs, make_benchmark(spark, ITEMS))
    expected = [
        row for row in DOCS if not brute_force_contamination([row], ITEMS)[0][2]
    ]
    assert decontaminated.columns == docs.columns
    assert_same_rows(collect_rows(decontaminated, "doc_id", "text"), expected)


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, ITEMS)
    ).isEmpty()
    result = find_contamination(
        make_documents(spark, [(1, "two words")]), make_benchmark(spark, [])
    )
    assert collect_rows(result) == [(1, 2, [], [])]


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "benchmark")
    ]
    expected = []
    for doc_id, n_words, hit_positions, matched_ids in brute_force_contamination(
        docs, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(benchmark_overlap(spark, medium_dir)), expected)
