"""Predefined queries over a directory of raw feed tables.

Each query takes ``(spark, data_dir)``, where the directory contains ``patients.parquet``,
``appointments.parquet`` and ``treatments.parquet``, and returns a DataFrame with amounts as
doubles. Queries that write accept an ``output_root``, defaulting to the shared scratch directory.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from clinicstar.plans.linking import CleanFeeds
from clinicstar.schema import Table
from clinicstar.sources.lake import Lake
from clinicstar.sources.scratch import scratch_folder
from clinicstar.sources.tables import read_feeds

# Default cutoff date for queries that compare two points in time.
MID_2025 = date(2025, 7, 1)


def open_lake(spark: SparkSession, output_root: str | None) -> Lake:
    """Return the lake at ``output_root``, or a temporary lake scoped to the application."""
    return Lake(output_root or scratch_folder(spark))


def clean_feeds(
    spark: SparkSession, data_dir: str, staged: Collection[Table] = ()
) -> CleanFeeds:
    """Read and clean the feeds in ``data_dir``. List feeds read more than once in ``staged``."""
    return CleanFeeds(read_feeds(spark, data_dir), staged)
