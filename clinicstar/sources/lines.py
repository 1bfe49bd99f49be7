"""Read delivered text files line by line, tracking each line's source file and line number.

Files stay splittable: a scan only records each line's input split and assigns an ID that is
consecutive within the split. ``number_lines`` converts these to line numbers without a sort.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.frames import union_with_label
from clinicstar.operators.sizing import fits_broadcast
from clinicstar.operators.skew import lookup
from clinicstar.sources.folders import Location
from clinicstar.sources.scratch import stage

# The columns that identify a delivered file.
FILE_KEYS = ["feed", "file_name"]

SCANNED_SCHEMA = (
    "feed string, file_name string, part string, split_start bigint, line_text string,"
    " scan_id bigint"
)

_SPLIT_KEYS = ["part", "split_start"]
_FILE_NAME_PARTITION_PREFIX = "file_name="
# Hidden marker and metadata files created by writers and desktop operating systems.
_MARKER_PATTERN = re.compile(
    r"/(_SUCCESS|_committed_\w+|_started_\w+|_(common_|spark_)?metadata|_temporary|\.DS_Store"
    r"|\.[^/]+\.crc)(/|$)"
)


class HiddenFilesError(ValueError):
    """A delivery contains data under names that start with ``_`` or ``.``, which Spark skips."""


def _unescape(name: Column) -> Column:
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _glob_base_path(location: str) -> str:
    """Return the deepest folder before the first wildcard, or ``location`` if it is not a glob."""
    prefix, *remainder = re.split(r"[*?\[{]", location, maxsplit=1)
    return (posixpath.dirname(prefix) or ".") if remainder else location


def hidden_files(spark: SparkSession, location: str) -> list[str]:
    """List the hidden paths at ``location`` that Spark would skip, excluding known markers."""
    paths = list(Location(spark, location).filled_below("[._]*"))
    folder, basename = posixpath.split(location)
    if basename.startswith("*"):
        paths += Location(spark, folder or ".").filled_below(f"[._]{basename}")
    return sorted({path for path in paths if not _MARKER_PATTERN.search(path)})


def _file_name(spark: SparkSession, path: Column, location: str) -> Column:
    """Derive ``file_name`` from the file's path relative to ``location``.

    For a file in a ``file_name=<name>`` partition folder, as created by a partitioned write, use
    the partition value instead.
    """
    folder = Location(spark, _glob_base_path(location)).encoded_path().rstrip("/") + "/"
    folder_pos = instr(path, folder)
    relative_path = when(folder_pos > 0, substr(path, folder_pos + len(folder)))
    name = _unescape(relative_path.otherwise(substring_index(path, "/", -1)))
    partition_value = substr(
        substring_index(name, "/", 1), lit(len(_FILE_NAME_PARTITION_PREFIX) + 1)
    )
    return (
        when(name.startswith(_FILE_NAME_PARTITION_PREFIX), _unescape(partition_value))
        .otherwise(name)
        .alias("file_name")
    )


def with_origin(text_df: DataFrame, location: str) -> DataFrame:
    """Add source file and split columns to a batch or streaming text scan of ``location``."""
    return text_df.select(
        _file_name(text_df.sparkSession, col("_metadata.file_path"), location),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_scan_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``scan_id`` to record scan order. Materialize the result before reading it twice."""
    return lines_df.withColumn("scan_id", monotonically_increasing_id())


class Delivery:
    """A set of input files, where ``locations`` maps each feed to a file, folder or glob."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        def read_text(location: str) -> DataFrame:
            if hidden_paths := hidden_files(spark, location):
                raise HiddenFilesError(
                    f"rename or move these hidden files: {', '.join(hidden_paths)}"
                )
            return spark.read.text(location, recursiveFileLookup=True)

        self._spark, self._locations = spark, locations
        text_dfs = run_concurrently(
            spark, [partial(read_text, location) for location in locations.values()]
        )
        self._texts = dict(zip(locations, text_dfs, strict=True))

    def scan(self) -> DataFrame:
        """Return all lines with source metadata, ready to be materialized for ``number_lines``."""
        scans = {
            feed: with_origin(self._texts[feed], location)
            for feed, location in self._locations.items()
        }
        return with_scan_ids(union_with_label(scans, "feed"))

    def files(self) -> DataFrame:
        """Return the ``feed`` and ``file_name`` of every file, including empty files."""

        def list_file_names(feed: str) -> DataFrame:
            paths = pa.table(
                {"path": pa.array(self._texts[feed].inputFiles(), pa.string())}
            )
            name = _file_name(self._spark, col("path"), self._locations[feed])
            return self._spark.createDataFrame(paths).select(name)

        return union_with_label(
            {feed: list_file_names(feed) for feed in self._locations}, "feed"
        )


def number_rows(
    staged_df: DataFrame, run_keys: Sequence[str], order: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per file as ``output_col``, shuffling only per-run aggregates.

    A run is a group of rows with the same ``run_keys``, which must be consecutive both in the file
    and in ``scan_id``. The aggregate expression ``order`` sorts the runs within a file.
    """
    join_key = xxhash64(*FILE_KEYS, *run_keys).alias("_run")
    runs_df = staged_df.groupBy(*FILE_KEYS, *run_keys).agg(
        F.min("scan_id").alias("first_id"),
        count("*").alias("rows"),
        order.alias("place"),
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(FILE_KEYS).orderBy("place"))
    offsets_df = stage(
        runs_df.select(
            join_key, (cumulative_rows - expr("rows + first_id - 1")).alias("_shift")
        )
    )
    projection = [
        *staged_df.drop("scan_id", *run_keys).columns,
        expr(f"scan_id + _shift AS {output_col}"),
    ]
    keyed_df = staged_df.select("*", join_key)
    if fits_broadcast(offsets_df):
        return keyed_df.join(broadcast(offsets_df), "_run").select(projection)
    return stage(
        lookup(keyed_df, offsets_df, ["_run"], deal_by="scan_id").select(projection)
    )


def number_lines(staged_scan_df: DataFrame) -> DataFrame:
    """Return ``feed``, ``file_name``, ``line_no`` (1-based, without gaps) and ``line_text``."""
    numbered_df = number_rows(
        staged_scan_df, _SPLIT_KEYS, struct(*_SPLIT_KEYS), "line_no"
    )
    return numbered_df.select(*FILE_KEYS, "line_no", "line_text")


def read_lines(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read the files at ``locations`` as numbered lines."""
    return number_lines(stage(Delivery(spark, locations).scan()))
