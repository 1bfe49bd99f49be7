"""Build a training data mixture from a table of raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables, and
processes the full output of the previous stage. Columns that a stage does not use pass through
unchanged, including nulls, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clinicstar.llm.decontamination import drop_contaminated
from clinicstar.llm.language import drop_unidentified, train_language_model
from clinicstar.llm.mixing import cyclic_weights, mix_sources
from clinicstar.llm.near_duplicates import drop_near_duplicates
from clinicstar.llm.queries import SOURCE_WEIGHTS
from clinicstar.llm.repeated_passages import drop_repeated_passages
from clinicstar.llm.support.tables import stored_result
from clinicstar.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on ``lang`` and drop texts that clearly match no known language.

    Null, empty and letterless texts are dropped. Documents with a null ``lang`` are still scored.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (80% five-word shingle overlap), keeping the first of each."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words from all but their first document; drop emptied documents."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or all of a shorter one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to cyclic weights 1, 2, 3, with one row per document copy."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result in the shared checkpoint folder."""
    run_stage = stored_result(lambda docs, stage_fn: stage_fn(spark, docs, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = run_stage(docs, stage_fn)
    return docs
