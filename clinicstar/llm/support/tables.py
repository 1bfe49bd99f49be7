"""Document keys, skew-aware joins back to documents, and materialisation helpers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Concatenate, ParamSpec
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, struct, xxhash64

from clinicstar.operators.sizing import is_small
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import scratch_folder, scratch_scope

Options = ParamSpec("Options")

DOC_KEY_SCHEMA = "struct<unnumbered: boolean, id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Sorts by id, nulls last.

    Only rows with the same id and text share a key, so duplicate texts do not create a hot key.
    """
    return struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(col("text").cast("string")).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the ``text`` of each row."""
    return docs.select(doc_key().alias("doc"), col("text").cast("string").alias("text"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    rows: DataFrame, staged_df: DataFrame, keys: Sequence[str], deal_by: str = "*"
) -> DataFrame:
    """Broadcast-join a small staged table to avoid shuffling ``rows``, otherwise use ``lookup``."""
    if is_small(staged_df):
        return rows.join(broadcast(staged_df), list(keys))
    return lookup(rows, staged_df, keys, deal_by=deal_by)


def join_docs(docs: DataFrame, staged_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a staged table on its ``doc`` key, broadcasting it if small to avoid shuffling text."""
    join_key = unique_column_name(docs, "stored_doc")
    right_df = staged_df.withColumnRenamed("doc", join_key)
    right_df = broadcast(right_df) if is_small(staged_df) else right_df
    return docs.join(right_df, doc_key() == col(join_key), how).drop(join_key)


def attach_texts(docs: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the document ``text`` to each row of a staged table, joining on ``doc``."""
    texts = docs.select("doc_id", col("text").cast("string"))
    return join_docs(texts, staged_df).withColumn("doc", doc_key()).drop("doc_id")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def stored_by_doc(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a table deduplicated and bucketed by ``doc``, so joins on ``doc`` do not shuffle it."""
    spark = rows.sparkSession
    table_name = f"clinicstar_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(buckets, "doc")
        .dropDuplicates(["doc"])
        .write.bucketBy(buckets, "doc")
    )
    with _eager_shuffle_cleanup(spark):
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark))
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stored_result(
    build: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Decorate a function to materialise its result as Parquet and delete intermediate files."""

    @wraps(build)
    def wrapper(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        output_path = scratch_folder(rows.sparkSession)
        with scratch_scope(), _eager_shuffle_cleanup(rows.sparkSession):
            result = build(rows, *args, **kwargs)
            result.write.mode("append").parquet(output_path)
        return rows.sparkSession.read.schema(result.schema).parquet(output_path)

    return wrapper
