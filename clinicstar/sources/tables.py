"""Parquet readers and writers for raw feeds and job output tables."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from clinicstar.functions.clock import timestamp_ntz_literal
from clinicstar.schema import FEEDS, Table

# DataFrames keyed by table name: either feeds or star schema tables.
Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, feed: Table) -> DataFrame:
    """Read a raw feed without enforcing a schema, so validation can report missing columns."""
    return read_table(spark, folder, feed.name)


class _LazyFeeds(Tables):
    def __init__(self, spark: SparkSession, folder: str, feeds: Sequence[Table]):
        self._readers = {
            f.name: cache(partial(read_feed, spark, folder, f)) for f in feeds
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


def read_feeds(spark: SparkSession, folder: str, *feeds: Table) -> Tables:
    """Return the given feeds (all three by default), each loaded lazily on first access."""
    return _LazyFeeds(spark, folder, feeds or FEEDS)


def filter_by_arrival(
    feeds: Tables, since: date | None = None, before: date | None = None
) -> Tables:
    """Filter feeds on ``received_at``, from ``since`` (inclusive) to ``before`` (exclusive)."""
    in_period = lit(True)
    if since is not None:
        in_period &= col("received_at") >= timestamp_ntz_literal(since)
    if before is not None:
        in_period &= col("received_at") < timestamp_ntz_literal(before)
    return {name: df.filter(in_period) for name, df in feeds.items()}


def split_into_deliveries(feeds: Tables, cutoff_dates: Sequence[date]) -> list[Tables]:
    """Split the feeds by arrival time, starting a new delivery on each of ``cutoff_dates``."""
    return [
        filter_by_arrival(feeds, since, before)
        for since, before in pairwise([None, *cutoff_dates, None])
    ]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def literal_rows(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small single-partition DataFrame of literals without a shuffle or Python worker."""
    structs = [
        struct(*(lit(v).alias(name) for name, v in record.items()))
        for record in records
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(structs)))


def _overwrite(
    rows: DataFrame, folder: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    if partition_by:
        # Avoid one small file per task in every partition. Large partitions are still split.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(folder)


def replace_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at ``folder`` and read it back."""
    _overwrite(rows, folder, partition_by, "static")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving other partitions unchanged."""
    _overwrite(rows, folder, partition_by, "dynamic")
