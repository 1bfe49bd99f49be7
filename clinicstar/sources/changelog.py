"""A keyed, merge-on-read table backed by a Parquet changelog.

Plain Parquet has no row-level updates, and rewriting a large table for each batch would cost far
more than the batch itself. Each version is therefore a directory of inserted rows (``sign`` 1) and
retracted rows (``sign`` -1), and reads take the latest entry per key. Files are sorted and lookups
push their key ranges down to the scan, so Parquet statistics skip most of a long history. Once the
changes reach a significant fraction of the table, it is compacted into a full base snapshot.

Rewriting a version replaces it, and reads can exclude a version and all later ones. An interrupted
step can therefore be retried against the state it originally read.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnotnull, lit
from pyspark.sql.types import StructType

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.dedup import keep_last, find_duplicate_keys
from clinicstar.operators.diff import find_changed_rows
from clinicstar.operators.ranges import within_ranges_of
from clinicstar.operators.sifting import should_prefilter, split_by_bitmap_filter
from clinicstar.operators.sizing import fits_broadcast, is_small, source_bytes
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.sources.folders import Location
from clinicstar.sources.scratch import COMPACT_CODEC, stage
from clinicstar.sources.tables import empty_table

_CHANGES, _BASE = "changes", "base"
_COMMIT_MARKER = "_committed"
# Broadcasting lookup keys beats a shuffle only if the table is at least this many times their size.
_BROADCAST_SIZE_RATIO = 10
# Compacting only after this much growth keeps its cost proportional to the data ingested.
_COMPACTION_GROWTH_RATIO = 0.25
# Page size sets the granularity of Parquet data skipping.
_ROWS_PER_PAGE = 2_000


def _should_broadcast(lookup_df: DataFrame, entries_df: DataFrame) -> bool:
    return _BROADCAST_SIZE_RATIO * source_bytes(lookup_df) < source_bytes(
        entries_df
    ) and fits_broadcast(lookup_df)


def signed_rows(changes_df: DataFrame) -> DataFrame:
    """Explode non-null ``old`` structs into retractions and ``new`` structs into inserts."""
    exploded_df = changes_df.selectExpr("explode(map(-1, old, 1, new)) AS (sign, row)")
    return exploded_df.filter(isnotnull("row")).select("row.*", "sign")


def expired_folders(spark: SparkSession, folder: str) -> list[str]:
    """List directories superseded by the latest committed base snapshot, for retention cleanup."""
    names = Location(spark, folder).names(f"*-{{{_BASE},{_CHANGES}}}")
    bases = (name for name in names if name.endswith(_BASE))
    committed_bases = (
        name
        for name in bases
        if Location(spark, f"{folder}/{name}/{_COMMIT_MARKER}").exists()
    )
    latest_base = max(committed_bases, default="")
    return [f"{folder}/{name}" for name in names if name < latest_base]


class ChangeLog:
    """A changelog-backed table at ``folder`` with the given ``schema`` and unique ``keys``.

    Files are sorted by ``sort_by``, which defaults to the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        versions_per_base: int = 20,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.versions_per_base = versions_per_base
        self._sort_by = list(sort_by or keys)
        self._entry_type = StructType.fromDDL(f"{schema}, sign int, version bigint")
        self.columns = self._entry_type.names[:-2]

    def append(self, version: int, signed_df: DataFrame) -> None:
        """Write a version's inserts (``sign`` 1) and retractions (-1), compacting first if due."""
        if self._is_base_due(version):
            snapshot_df = self.read(before=version).withColumn("sign", lit(1))
            self._write(snapshot_df, self._path(version, _BASE), version - 1)
        self._write(signed_df, self._path(version, _CHANGES), version)

    def revise(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        row_schema = self._entry_type[:-2]
        self.commit(
            version,
            find_changed_rows(old_df.to(row_schema), new_df.to(row_schema), self.keys),
        )

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Write changes given as ``old`` and ``new`` structs, either of which may be null."""
        self.append(version, signed_rows(changes_df))

    def overwrite_keys(self, version: int, df: DataFrame) -> None:
        """Upsert rows without looking up the rows they replace.

        No retractions are written, so once this replaces a row, the table may only be read in full
        or by key.
        """
        self.append(version, df.withColumn("sign", lit(1)))

    def changes(self, version: int) -> DataFrame:
        """Return the signed rows of a single version."""
        return self._scan([self._path(version, _CHANGES)]).drop("version")

    def read(
        self, before: int | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the table state prior to version ``before``, or the current state by default."""
        entries_df = self._entries(before)
        return self._resolve(
            entries_df if predicate is None else entries_df.filter(predicate)
        )

    def matching(
        self, lookup_df: DataFrame, before: int | None = None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows that match ``lookup_df``, with its ``carry`` columns appended.

        A retraction repeats the values of the row it retracts, so entries can be filtered before
        they are resolved, and the rest of the table is never aggregated.
        """
        join_keys = [name for name in lookup_df.columns if name not in carry]
        entries_df = self._entries(before)
        if not is_small(entries_df):
            tasks = [partial(within_ranges_of, lookup_df, name) for name in join_keys]
            entries_df = entries_df.filter(
                reduce(and_, run_concurrently(self.spark, tasks))
            )
        distinct_lookup_df = lookup_df.distinct()
        if _should_broadcast(lookup_df, entries_df):
            return self._resolve(
                entries_df.join(broadcast(distinct_lookup_df), join_keys), *carry
            )
        candidates_df, _ = split_by_bitmap_filter(
            entries_df, lookup_df.select(join_keys)
        )
        if set(self.keys) <= set(join_keys):
            # Resolving shuffles and sorts by the keys anyway, so a broadcast would save nothing.
            return self._resolve(
                candidates_df.join(distinct_lookup_df.hint("merge"), join_keys), *carry
            )
        join_lookup = partial(
            lookup,
            table=distinct_lookup_df,
            keys=join_keys,
            hot=find_hot_groups(entries_df, join_keys),
        )
        revised_df, unchanged_df = self._part_revised(candidates_df, entries_df)
        resolved_df = self._resolve(join_lookup(revised_df), *carry)
        return resolved_df.union(join_lookup(unchanged_df).select(resolved_df.columns))

    def rivals(
        self, incoming_df: DataFrame, before: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return existing rows matching the keys of ``incoming_df``, then its rows in two parts.

        Rows in the first part may have duplicate keys. Keys in the second are new and unique.
        """
        existing_df = self.matching(incoming_df.select(self.keys), before)
        if should_prefilter(incoming_df):
            existing_df = stage(existing_df)
        conflicting_keys_df = existing_df.select(self.keys).union(
            find_duplicate_keys(incoming_df, self.keys)
        )
        return existing_df, *split_by_bitmap_filter(incoming_df, conflicting_keys_df)

    def _part_revised(
        self, candidates_df: DataFrame, entries_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split candidates into entries that need resolving and entries with no retractions."""
        return split_by_bitmap_filter(
            candidates_df, entries_df.filter("sign = -1").select(self.keys)
        )

    def _is_base_due(self, version: int) -> bool:
        if (
            version % self.versions_per_base
            or len(active_folders := self._live_folders(version)) < 2
        ):
            return False
        delta_bytes, base_bytes = (
            source_bytes(self._scan(folders))
            for folders in (active_folders[:-1], active_folders[-1:])
        )
        return delta_bytes >= _COMPACTION_GROWTH_RATIO * base_bytes

    def _write(self, signed_df: DataFrame, folder: str, version: int) -> None:
        entries_df = signed_df.withColumn("version", lit(version)).to(self._entry_type)
        writer = entries_df.sortWithinPartitions(self._sort_by).write.mode("overwrite")
        writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(folder, compression=COMPACT_CODEC)
        Location(self.spark, f"{folder}/{_COMMIT_MARKER}").touch()

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:010d}-{kind}"

    def _is_committed(self, folder: str) -> bool:
        return Location(self.spark, f"{folder}/{_COMMIT_MARKER}").exists()

    def _live_folders(self, before: int | None) -> list[str]:
        """List the latest base and later changes. A base holds the state before its version."""
        active_folders = []
        for name in reversed(Location(self.spark, self.folder).names()):
            folder = f"{self.folder}/{name}"
            is_past_cutoff = before is not None and folder >= self._path(
                before, _CHANGES
            )
            if not is_past_cutoff and self._is_committed(folder):
                active_folders.append(folder)
                if name.endswith(_BASE):
                    break
        return active_folders

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._entry_type)
        return self.spark.read.schema(self._entry_type).parquet(*folders)

    def _entries(self, before: int | None) -> DataFrame:
        return self._scan(self._live_folders(before))

    def _resolve(self, entries_df: DataFrame, *carry: str) -> DataFrame:
        latest_df = keep_last(entries_df, self.keys, expr("version * 4 + sign"))
        return latest_df.filter("sign = 1").select(*self.columns, *carry)


class IncrementalCounts(ChangeLog):
    """The row ``count`` of another table, grouped by the columns in ``schema``.

    Each version stores only count deltas, so the source rows never need to be recounted.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(
            spark, folder, f"{schema}, count bigint", StructType.fromDDL(schema).names
        )

    def add(self, version: int, signed_df: DataFrame) -> None:
        """Write the count deltas for one version of the source table's inserts and retractions."""
        deltas_df = signed_df.groupBy(self.keys).agg(F.sum("sign").alias("count"))
        self.overwrite_keys(version, deltas_df.filter("count != 0"))

    def _part_revised(
        self, candidates_df: DataFrame, entries_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return candidates_df, candidates_df.limit(0)

    def _resolve(self, entries_df: DataFrame, *carry: str) -> DataFrame:
        counts_df = entries_df.groupBy(*self.keys, *carry).agg(
            F.sum("count").alias("count")
        )
        return counts_df.filter("count > 0").select(*self.columns, *carry)
