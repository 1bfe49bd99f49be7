"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads full Parquet tables.

The tables in ``data_dir`` are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). The classifiers exclude 20% of the documents from training and
flag them as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    equal_null,
    length,
    sha2,
    size,
    sort_array,
    when,
    zeroifnull,
)

from clinicstar.llm.decontamination import find_contamination
from clinicstar.llm.embedding_duplicates import find_embedding_duplicates
from clinicstar.llm.html_text import extract_main_text
from clinicstar.llm.language import identify_language, train_language_model
from clinicstar.llm.licenses import scan_licenses
from clinicstar.llm.mixing import cyclic_weights, plan_mix
from clinicstar.llm.near_duplicates import find_near_duplicates
from clinicstar.llm.quality import score_quality, train_quality_model
from clinicstar.llm.repeated_passages import remove_repeated_passages
from clinicstar.llm.support.tables import attach
from clinicstar.llm.toxicity import score_toxicity, train_toxicity_model
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
# Phrases that the licence report always lists, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _is_holdout() -> Column:
    """Flag a deterministic 20% of ids. Null ids yield null and are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    """Load the labelled training texts, excluding ids with conflicting labels."""
    consensus = when(F.min(label) == F.max(label), F.min(label)).alias(label)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .groupBy("doc_id")
        .agg(consensus)
    )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return attach(texts, stage(labels.dropna()), ["doc_id"])


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its highest-scoring word window."""
    model = train_toxicity_model(_load_training_examples(spark, data_dir, "toxic"))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", _is_holdout(), "score", _predicted_label(), "worst_window"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document (source weights cycle 1, 2, 3; at most 3 copies)."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 10-gram overlap with the benchmark and summarise matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 3-word shingle Jaccard similarity >= 0.85, flagging each minimum id."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=3, similarity=0.85)
    return groups.withColumn("kept", equal_null("doc_id", "component_id"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of base phrase matches."""
    matches = concat("phrase_hits", "detections")
    return scan_licenses(read_table(spark, data_dir, "documents"), BASE_PHRASES).select(
        "doc_id",
        "n_words",
        size("phrase_hits").cast("bigint").alias("n_base"),
        array_min("phrase_hits.start").alias("first_word"),
        array_max("phrase_hits.start").alias("last_word"),
        _to_sorted_csv(col("phrase_hits.label")).alias("base_labels"),
        _to_sorted_csv(matches["label"]).alias("labels"),
        zeroifnull(array_max(matches["confidence"])).alias("score"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors by cosine similarity >= 0.95, flagging the first of each group as ``kept``."""
    groups = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", equal_null("vec_id", "component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    model = train_quality_model(_load_training_examples(spark, data_dir, "quality"))
    scored = score_quality(
        read_table(spark, data_dir, "documents"), model, "source", "lang"
    )
    return scored.select(
        "doc_id",
        _is_holdout(),
        "score",
        _predicted_label(),
        "text_score",
        "host_prior",
        "path_prior",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and a low-confidence flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select("doc_id", _is_holdout(), "lang_pred", "score", "rejected")
