"""Language, toxicity and quality: accuracy on held-out documents, and behaviour on made-up ones."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull, lit, when

from clinicstar.llm import queries
from clinicstar.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from clinicstar.llm.quality import (
    score_quality,
    train_quality_model,
    url_host,
    url_section,
)
from clinicstar.llm.toxicity import score_toxicity, train_toxicity_model
from clinicstar.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    random_words,
    capture_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table

# Two made-up languages, each with letters of its own.
NORTH, SOUTH = "aeklmnt", "ioubdgrs"
# Made-up words that stand in for insults.
INSULTS = ["grumblewort", "snarkface", "blatherskite", "dunderpate"]
VOCABULARY = random_words("vocabulary", 400)


def make_comment(seed: int, words: int, insults: int = 0) -> str:
    draw = random.Random(seed)
    chosen = draw.choices(VOCABULARY, k=words) + draw.choices(INSULTS, k=insults)
    return " ".join(draw.sample(chosen, len(chosen)))


def held_out_confusion_counts(spark, folder: str, query, label: str) -> Counter:
    scored = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    return Counter(collect_rows(scored.filter("held_out"), label, "predicted"))


def test_held_out_languages_are_named_with_honest_confidence(spark, large_dir):
    predicted = queries.language_predictions(spark, large_dir).filter("held_out")
    compared = predicted.join(read_table(spark, large_dir, "documents"), "doc_id")
    right, score, rejected = compared.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    ).first()
    assert right > 0.99 and rejected < 0.01
    assert score == pytest.approx(right, abs=0.01)


def test_language_of_odd_rows(spark, capsys):
    examples = [
        (random_text(i, 40, (NORTH, SOUTH)[i % 2]), ("no", "so")[i % 2])
        for i in range(300)
    ]
    examples += [
        (None, "no"),
        ("", "so"),
        (random_text(0, 40, SOUTH), None),
        examples[0],
    ]
    model = train_language_model(table(spark, "text string, lang string", examples))
    mostly_south = f"{random_text(1, 1_000, NORTH)} {random_text(2, 100_000, SOUTH)}"
    north = random_text("new", 30, NORTH).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ² €"),
        (None, north),
        (None, north),
        (4, mostly_south),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (5, random_text(3, 50, "бвгджз"))]),
        "score",
        "lang",
    )
    found = identify_language(docs, model)
    assert "Exchange" not in capture_plan(found, capsys)
    expected = [(i, "und", True, 0.0) for i in (1, 2, 3)] + [
        (None, "no", False, 1.0)
    ] * 2
    known = found.filter("NOT doc_id <=> 5").withColumn("score", F.round("score", 1))
    results = collect_rows(known, "doc_id", "lang_pred", "rejected", "score")
    assert_same_rows(results, [*expected, (4, "so", False, 1.0)])
    kept = collect_rows(drop_unidentified(docs, model), "doc_id", "score")
    assert_same_rows(kept, [(None, "mine"), (None, "mine"), (4, "mine")])


def test_wrong_language_labels_do_not_get_good_texts_rejected(spark):
    langs = ["no", "so"] * 9 + ["so", "no"]
    rows = [
        (random_text(i, 40, (NORTH, SOUTH)[i % 2]), langs[i % 20]) for i in range(1_000)
    ]
    docs = table(spark, "text string, lang string", rows)
    assert drop_unidentified(docs, train_language_model(docs)).count() >= 990


def test_wording_at_the_very_end_of_long_examples_is_familiar(spark):
    endings = {"no": "wxyz zyxw", "so": "cfhj jhfc"}
    examples = [
        (f"{random_text(i, 3_000, letters)} {endings[lang]}", lang)
        for lang, letters in (("no", NORTH), ("so", SOUTH))
        for i in range(10)
    ]
    model = train_language_model(table(spark, "text string, lang string", examples))
    *_, familiarity = model.evidence(pa.array(endings.values()))
    assert familiarity.tolist() == [1, 1]


def test_held_out_toxic_documents_are_caught(spark, large_dir):
    outcomes = held_out_confusion_counts(
        spark, large_dir, queries.toxicity_scores, "toxic"
    )
    assert outcomes[1, 1] > 0.9 * (outcomes[1, 1] + outcomes[1, 0])
    assert outcomes[0, 1] < 0.01 * outcomes[0, 0]


def test_toxicity_of_odd_rows(spark):
    labels = [1, 0, 0, 0] * 100
    examples = [
        (make_comment(i, 20 + 7 * i % 300, 4 * toxic), toxic)
        for i, toxic in enumerate(labels)
    ]
    examples += [(None, 1), ("", 0), (make_comment(0, 9, 9), None), examples[0]]
    model = train_toxicity_model(table(spark, "text string, toxic int", examples))
    rude = "SNARKFACE, you Dunderpate!"
    polite = make_comment(1, 90_000)
    rude_ending = f"{polite} {make_comment(2, 9_000, 3_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, polite),
        (None, rude),
        (None, rude),
        (4, rude_ending),
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents(spark, rows), "score"), model
    )
    results = collect_rows(
        scored.select("doc_id", col("score") > 0.5, isnotnull("worst_window"))
    )
    assert_same_rows(results, [(i, i in (None, 4), i in (None, 4)) for i, _ in rows])
    assert (
        scored.filter("doc_id IS NULL").first().worst_window
        == "snarkface you dunderpate"
    )


def test_held_out_junk_is_told_from_good_documents(spark, large_dir):
    outcomes = held_out_confusion_counts(
        spark, large_dir, queries.quality_scores, "quality"
    )
    assert outcomes[0, 0] + outcomes[1, 1] > 0.99 * outcomes.total()


def quality_model(spark):
    """Plain text is good, shouted text is bad, and text with digits is either."""
    examples = [(random_text(i, 40), 1) for i in range(60)]
    examples += [(random_text(i, 40).upper(), 0) for i in range(60)]
    examples += [
        (random_text(i, 40, "abc123"), label) for i in range(60) for label in (0, 1)
    ]
    return train_quality_model(
        table(spark, "text string, quality int", examples + [(None, None)])
    )


def test_sites_sway_doubtful_documents_in_proportion_to_their_record(
    spark, either_size
):
    good = random_text(1, 40)
    bad = random_text(2, 40).upper()
    doubtful = random_text(3, 40, "abc123")
    records = {
        ("fine", "a"): [good] * 60,
        ("mixed", "news"): [good] * 40,
        ("barely seen", "a"): [good],
        ("unseen", "a"): [],
        ("mixed", "forum"): [bad] * 40,
        ("spam", "a"): [bad] * 60,
    }
    rows = [(None, text, *site) for site, texts in records.items() for text in texts]
    sites = [*records, (None, "a"), ("spam", None)]
    rows += [(i, doubtful, *site) for i, site in enumerate(sites)]
    docs = table(spark, "doc_id long, text string, site string, dir string", rows)
    docs = with_conflicting_columns(docs, "host", "path", "evidence")
    scored = score_quality(docs, quality_model(spark), "site", "dir").collect()
    assert len(scored) == len(rows)
    *ranked, no_host, no_path = sorted(row for row in scored if row.doc_id is not None)
    assert np.all(np.diff([row.score for row in ranked]) < 0)
    assert ranked[0].score > 0.9 and ranked[-1].score < 0.1
    assert ranked[3].score == pytest.approx(no_host.score)
    assert no_host.score == pytest.approx(no_host.text_score, abs=0.02)
    assert no_path.path_prior == no_path.host_prior < 0.1


def test_sites_that_differ_only_by_chance_sway_nothing(spark):
    draw = random.Random(0)
    texts = [random_text(1, 40), random_text(2, 40).upper()]
    rows = [
        (i, draw.choice(texts), f"https://www.Site{i % 200}.example/d/")
        for i in range(1_000)
    ]
    rows += [
        (None, None, None),
        (1, "", "no url"),
        (2, random_text(4, 100_000), "http://m.long.example"),
    ]
    docs = table(spark, "doc_id long, text string, url string", rows)
    site = url_host("url"), url_section("url")
    sites = set(collect_rows(docs.select(*site)))
    assert {
        ("site7.example", "d"),
        ("long.example", ""),
        (None, ""),
        (None, None),
    } <= sites
    scored = score_quality(docs, quality_model(spark), *site).collect()
    assert len(scored) == len(rows)
    assert all(0.35 < row.path_prior < 0.65 and 0 <= row.score <= 1 for row in scored)


def test_without_examples_or_rows(spark):
    nothing = table(
        spark, "doc_id long, text string, lang string, toxic int, quality int", []
    )
    docs = make_documents(spark, [(1, "some words")])
    languages = train_language_model(nothing)
    toxicity = train_toxicity_model(nothing)
    quality = train_quality_model(nothing)
    site = lit("site")
    assert collect_rows(
        identify_language(docs, languages), "lang_pred", "rejected"
    ) == [("und", True)]
    assert score_toxicity(docs, toxicity).first().score < 0.05
    assert score_quality(docs, quality, site, site).first().score == pytest.approx(0.5)
    assert identify_language(nothing, languages).isEmpty()
    assert score_toxicity(nothing, toxicity).isEmpty()
    assert score_quality(nothing, quality, site, site).isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.language_predictions, queries.toxicity_scores],
    ids=lambda q: q.__name__,
)
def test_held_out_labels_and_sources_never_reach_a_score(
    spark, small_dir, tmp_path, query
):
    def falsified(name: str, wrong: object):
        held_out = crc32(col("doc_id").cast("string")) % 5 == 0
        return {name: when(held_out, wrong).otherwise(col(name))}

    changes = {
        "documents": falsified("lang", "xx") | {"source": lit("other")},
        "labels": falsified("toxic", 1 - col("toxic")),
    }
    for name, columns in changes.items():
        changed = read_table(spark, small_dir, name).withColumns(columns).repartition(3)
        changed.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))), collect_rows(query(spark, small_dir))
    )
