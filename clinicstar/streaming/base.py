"""Base class and file source helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clinicstar.schema import Table
from clinicstar.sources.lines import hidden_files
from clinicstar.sources.scratch import scratch_scope
from clinicstar.sources.tables import Tables

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, folder: str, **options: Any) -> DataStreamReader:
    """Return a stream reader for all files under ``folder``, regardless of modification time.

    By default Spark skips files a week older than the newest, and a moved file keeps its mtime.
    Hidden files may be uploads in progress, so they trigger a warning rather than an error.
    """
    if hidden_paths := hidden_files(spark, folder):
        log.warning("not taken in until renamed: %s", ", ".join(hidden_paths))
    defaults = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return spark.readStream.options(**(defaults | options))


def watch_feeds(
    spark: SparkSession, landing_dir: str, *feeds: Table, **options: Any
) -> dict[str, DataFrame]:
    """Stream the raw Parquet files that arrive under ``<landing_dir>/<feed name>``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    def read_stream(folder: str, feed: Table) -> DataFrame:
        return (
            file_stream(spark, folder, **options)
            .schema(feed.raw_schema)
            .parquet(folder)
        )

    return {
        feed.name: read_stream(f"{landing_dir}/{feed.name}", feed) for feed in feeds
    }


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``root``.

    Each micro-batch reads earlier table versions and writes the version matching its batch ID.
    Replays after a restart are therefore idempotent: they rewrite the same rows without duplicates.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, streams: Tables, **trigger: Any) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to Spark's stream writer."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            with scratch_scope():
                self.apply(batch_df, version)

        writer = self.prepare(streams).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.foreachBatch(process_batch).start()

    @abstractmethod
    def prepare(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""
