"""Commit tracking and state storage for incremental batch and streaming ingestion."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clinicstar.operators.dedup import keep_first
from clinicstar.operators.diff import find_changed_rows
from clinicstar.operators.sifting import should_prefilter
from clinicstar.plans.cleaning import clean, standardise, valid_rows
from clinicstar.schema import APPOINTMENTS, Table
from clinicstar.sources.changelog import ChangeLog, signed_rows
from clinicstar.sources.folders import Location
from clinicstar.sources.scratch import COMPACT_CODEC, scratch_scope, stage


@dataclass(frozen=True)
class DeliveryCounter:
    """Tracks the number of committed batches.

    Readers only see versions below this count, so a partially written batch is never visible.
    The next batch reuses its version number and overwrites it.
    """

    spark: SparkSession
    folder: str

    def completed(self) -> int:
        return max(map(int, Location(self.spark, self.folder).names()), default=-1) + 1

    @contextmanager
    def next_version(self) -> Iterator[int]:
        """Yield the version to write, and commit it if the block exits without an error."""
        version = self.completed()
        with scratch_scope():
            yield version
        Location(self.spark, f"{self.folder}/{version:010d}").touch()


class CleanedFeedStore(ChangeLog):
    """Stores the cleaned rows ingested from a feed so far, including orphan records."""

    def __init__(self, spark: SparkSession, root: str, feed: Table):
        schema = f"{feed.exact_schema}, row_seq bigint, received_at timestamp_ntz"
        if feed == APPOINTMENTS:
            schema += ", visit_duration_minutes double, appointment_month string"
        super().__init__(spark, f"{root}/{feed.name}", schema, [feed.key])
        self.feed = feed

    def absorb(self, raw_df: DataFrame, version: int) -> DataFrame:
        """Merge raw rows into the cleaned feed and return the signed change records.

        Deduplication keeps the valid row with the lowest ``row_seq`` for each ID, regardless of
        arrival order, so reprocessing rows is idempotent.
        """
        if version == 0 and not should_prefilter(raw_df):
            self.overwrite_keys(version, clean(raw_df, self.feed).select(self.columns))
        else:
            valid_df = standardise(valid_rows(raw_df, self.feed), self.feed).select(
                self.columns
            )
            existing_df, conflicting_df, non_conflicting_df = self.rivals(
                stage(valid_df, COMPACT_CODEC), before=version
            )
            diff_df = find_changed_rows(
                existing_df, keep_first(conflicting_df, self.keys, "row_seq"), self.keys
            )
            resolved_df = signed_rows(
                diff_df.filter("old IS NULL OR new.row_seq < old.row_seq")
            )
            self.append(
                version,
                resolved_df.unionByName(non_conflicting_df.withColumn("sign", lit(1))),
            )
        return self.changes(version)
