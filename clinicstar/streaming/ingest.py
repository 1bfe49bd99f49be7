"""Ingest CSV files as they land and append their records to one table per feed."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.frames import (
    count_null_cells,
    union_with_label,
    sum_or_zero,
    union_all,
)
from clinicstar.schema import FEEDS, Table
from clinicstar.sources.csv_files import CsvFiles
from clinicstar.sources.folders import Location
from clinicstar.sources.lines import FILE_KEYS, number_lines, with_origin, with_scan_ids
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import Tables, replace_table
from clinicstar.streaming.base import StreamJob, file_stream

_FILE_LOG = "files"
_FILE_COUNTS = ["record_count", "skipped_lines", "missing_values"]


def watch_csv_files(
    spark: SparkSession, landing_dir: str, **options: Any
) -> dict[str, DataFrame]:
    """Stream lines from files placed atomically under ``<landing_dir>/<feed name>``."""

    def read_stream(folder: str) -> DataFrame:
        return with_origin(file_stream(spark, folder, **options).text(folder), folder)

    return {feed.name: read_stream(f"{landing_dir}/{feed.name}") for feed in FEEDS}


class FileIngest(StreamJob):
    """Ingests each file once, parsing it with its own header, and maintains an ingestion log.

    Spark never splits a file across micro-batches, so a batch is read like a folder of files.
    """

    def prepare(self, streams: Tables) -> DataFrame:
        return union_with_label(streams, "feed")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        files = CsvFiles(number_lines(stage(with_scan_ids(batch_df))))

        def append_records(feed: Table) -> DataFrame:
            written_df = replace_table(
                files.records(feed), f"{self.root}/{feed.name}/batch={version}"
            )
            missing_count = count_null_cells(feed.columns).alias("missing_values")
            return written_df.select(
                *FILE_KEYS, lit(1).alias("record_count"), missing_count
            )

        record_metrics_dfs = run_concurrently(
            self.spark, [partial(append_records, feed) for feed in FEEDS]
        )
        skipped_df = files.bad_lines().filter("outcome = 'skipped'")
        metrics_df = union_all(
            [
                files.headers.select(FILE_KEYS),
                skipped_df.select(*FILE_KEYS, lit(1).alias("skipped_lines")),
                *record_metrics_dfs,
            ]
        )
        file_log_df = metrics_df.groupBy(FILE_KEYS).agg(
            *(sum_or_zero(name).alias(name) for name in _FILE_COUNTS)
        )
        replace_table(file_log_df, f"{self.root}/{_FILE_LOG}/batch={version}")

    def read(self) -> DataFrame:
        """Return the counts of records, skipped lines and missing values per ingested file."""
        return self._table(_FILE_LOG, [f"{name} bigint" for name in _FILE_COUNTS])

    def records(self, feed: Table) -> DataFrame:
        """Return a feed's ingested records with their source file and record number."""
        return self._table(
            feed.name, ["record_no bigint", *(f"{c} string" for c in feed.columns)]
        )

    def _table(self, name: str, column_defs: list[str]) -> DataFrame:
        folder = f"{self.root}/{name}"
        Location(self.spark, folder).make_folder()
        schema = ", ".join(["feed string", "file_name string", *column_defs])
        return self.spark.read.schema(schema).parquet(folder).drop("batch")
