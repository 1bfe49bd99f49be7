"""Test the pipeline end to end on a synthetic corpus with bad records injected for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinicstar.sources.scratch import stage
from tests.llm.corpus import replace_words, random_text, with_conflicting_columns
from tests.support import collect_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"no": "aeklmnt", "so": "ioubdgrs"}


def random_text_in_language(seed: object, n_words: int, lang: str = "no") -> str:
    return random_text(seed, n_words, LETTERS[lang])


def test_each_stage_removes_only_its_expected_records(spark, tmp_path):
    question = random_text_in_language("question", 12)
    passage = random_text_in_language("passage", 70)
    langs = {i: ("no", "so")[i % 2] for i in range(120)}
    clean = {i: random_text_in_language(i, 100, lang) for i, lang in langs.items()}
    clean |= {
        200: f"{random_text_in_language(200, 90)} {passage}",
        None: random_text_in_language("unnumbered", 60),
    }
    dropped_by_stage = {
        "language_id": {
            300: None,
            301: "",
            302: "1234 ...",
            303: random_text(0, 80, "бвгджз"),
        },
        "near_dedup": {310: clean[0], 311: replace_words(clean[2], [50])},
        "substring_dedup": {320: passage},
        "decontamination": {330: f"{random_text_in_language(330, 80)} {question}"},
    }
    texts = clean | {321: f"{passage} {random_text_in_language(321, 90)}"}
    for cases in dropped_by_stage.values():
        texts |= cases
    sources = ["a", "a", "a", "b", None]
    rows = [
        (i, text, langs.get(i), sources[(i or 0) % 5], None)
        for i, text in texts.items()
    ]
    docs = stage(
        with_conflicting_columns(
            table(spark, SCHEMA, [*rows, rows[5]]), "score", "cut", "rejected"
        )
    )
    benchmark = table(spark, "item_id long, text string", [(1, question)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    input_columns = docs.columns
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, str(tmp_path)))
        texts = {
            i: text for i, text in texts.items() if i not in dropped_by_stage[name]
        }
        if name == "substring_dedup":
            texts[321] = random_text_in_language(321, 90)
        assert docs.columns == input_columns
        assert dict(collect_rows(docs, "doc_id", "text")) == texts
        # The duplicate row remains until the near_dedup stage.
        assert docs.count() == len(texts) + (name == "language_id")
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    words_by_source = dict(collect_rows(mixed.groupBy("source").agg(F.sum("size"))))
    unit_share = sum(len(text.split()) for text in texts.values()) / 6
    assert words_by_source == pytest.approx(
        {"a": unit_share, "b": 2 * unit_share, None: 3 * unit_share}, abs=80
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    for name, schema in [
        ("documents", SCHEMA),
        ("benchmark", "item_id long, text string"),
    ]:
        table(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
