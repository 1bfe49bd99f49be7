"""Clean the three feeds and link each row to its parent by foreign key."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from clinicstar.concurrency import run_once, locked_cached_property
from clinicstar.operators.dedup import find_duplicate_keys
from clinicstar.operators.frames import union_all
from clinicstar.operators.sifting import should_prefilter, split_by_bitmap_filter
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.plans.cleaning import (
    field_values,
    deduplicate_valid_rows,
    parse,
    parse_and_deduplicate,
    standardise,
    with_validity,
    deduplicate_parsed,
)
from clinicstar.schema import APPOINTMENTS, FEEDS, PATIENTS, TREATMENTS, Table
from clinicstar.sources.scratch import COMPACT_CODEC, stage
from clinicstar.sources.tables import Tables


class Disposition(StrEnum):
    """The processing outcome of a raw row, stored in the ``fate`` column."""

    INVALID = "invalid"
    DUPLICATE = "duplicate"
    ORPHAN = "orphan"
    CASCADED = "cascaded"
    LOADED = "loaded"


def filter_by_disposition(df: DataFrame, *dispositions: Disposition) -> DataFrame:
    """Return the rows whose ``fate`` is one of the given dispositions."""
    return df.filter(col("fate").isin([d.value for d in dispositions]))


@dataclass(frozen=True)
class LinkedRows:
    """The inputs to the star schema, built from stored feeds that are already cleaned."""

    patients: DataFrame
    visits: DataFrame
    star_treatments: DataFrame

    @classmethod
    def of(cls, cleaned: Tables) -> "LinkedRows":
        def drop_orphans(parent_df: DataFrame, feed: Table) -> DataFrame:
            df = cleaned[feed.name]
            join_keys = [feed.parent_key]
            parent_keys = parent_df.select(join_keys)
            candidate_df, matched_df = split_by_bitmap_filter(
                df, df.select(join_keys).distinct().join(parent_keys, join_keys, "anti")
            )
            return stage(
                lookup(candidate_df, parent_keys, join_keys, "semi").unionByName(
                    matched_df
                ),
                COMPACT_CODEC,
            )

        visits = drop_orphans(cleaned[PATIENTS.name], APPOINTMENTS)
        return cls(cleaned[PATIENTS.name], visits, drop_orphans(visits, TREATMENTS))


class CleanFeeds:
    """The cleaned feeds, each built on first access.

    Deduplication runs before the parent lookup, so an id whose first valid row is an orphan is
    excluded from the star schema even if a later duplicate references an existing parent.

    Feeds in ``staged`` are materialised once for reuse. The others stay lazy, which avoids the
    write for a plan that reads them only once. Cleaned rows keep their declared fields,
    ``row_seq`` and any ``extra`` columns of the raw feeds.
    """

    def __init__(
        self, raw: Tables, staged: Collection[Table] = FEEDS, extra: Sequence[str] = ()
    ):
        self.raw = raw
        self._staged = staged
        self._extra = extra
        self._accounted = {
            feed: run_once(partial(self._account, feed)) for feed in FEEDS
        }

    @locked_cached_property
    def patients(self) -> DataFrame:
        """Cleaned patients. They have no parent, so their ``fate`` is always loaded."""
        return self._cleaned(PATIENTS)

    @locked_cached_property
    def appointments(self) -> DataFrame:
        """Cleaned appointments, with a ``fate`` of loaded or orphan."""
        return self._cleaned(APPOINTMENTS)

    @locked_cached_property
    def treatments(self) -> DataFrame:
        """Cleaned treatments, with a ``fate`` of loaded, orphan or cascaded."""
        return self._cleaned(TREATMENTS)

    @locked_cached_property
    def visits(self) -> DataFrame:
        """Cleaned appointments that reference a cleaned patient."""
        return filter_by_disposition(self.appointments, Disposition.LOADED)

    @locked_cached_property
    def star_treatments(self) -> DataFrame:
        """Cleaned treatments that reference a visit."""
        return filter_by_disposition(self.treatments, Disposition.LOADED)

    @locked_cached_property
    def treatments_with_visit(self) -> DataFrame:
        """Loaded treatments with their visit's patient, doctor, start and month; never staged."""
        visit_cols = ["patient_id", "doctor_id", "start_time", "appointment_month"]
        return self.join_parents(
            TREATMENTS, self.visits.select("appointment_id", *visit_cols)
        )

    def accounted(self, feed: Table) -> DataFrame:
        """Return a feed's cleaned and invalid rows with their ``fate``, omitting only duplicates.

        This lets a run reconcile its row counts without parsing the feed a second time.
        """
        return self._accounted[feed]()

    def unlinked(self, feed: Table) -> DataFrame:
        """Return a cleaned feed including orphans, for a plan whose own join drops them."""
        return standardise(self._kept(feed), feed)

    def join_parents(
        self, feed: Table, parent_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a cleaned feed to a table of unique parents, handling skew from placeholder keys."""
        return self._join(feed, self._kept(feed), parent_df, how)

    def _kept(self, feed: Table) -> DataFrame:
        deduped_df = deduplicate_valid_rows(self.raw[feed.name], feed)
        return deduped_df.select("row_seq", *feed.columns, *self._extra)

    def _cleaned(self, feed: Table) -> DataFrame:
        if feed in self._staged:
            df = self.accounted(feed).filter(col("fate") != Disposition.INVALID.value)
        else:
            df = self._link(feed, self._kept(feed))
        return standardise(df, feed)

    def _account(self, feed: Table) -> DataFrame:
        raw_df = self.raw[feed.name]
        if feed in self._staged and should_prefilter(raw_df):
            linked_df = self._sift_and_link(feed, parse(raw_df, feed))
        else:
            linked_df = self._link(feed, parse_and_deduplicate(raw_df, feed))
        disposition = when(col("is_valid"), col("fate")).otherwise(
            Disposition.INVALID.value
        )
        classified_df = linked_df.select(
            "row_seq", *feed.columns, *self._extra, disposition.alias("fate")
        )
        return (
            stage(classified_df, COMPACT_CODEC)
            if feed in self._staged
            else classified_df
        )

    def _sift_and_link(self, feed: Table, parsed_df: DataFrame) -> DataFrame:
        """Deduplicate and link, shuffling only rows with a duplicate id or no loaded parent."""
        duplicate_keys = find_duplicate_keys(parsed_df, [feed.key])
        if feed == PATIENTS:
            candidate_df, passthrough_df = split_by_bitmap_filter(
                parsed_df, duplicate_keys
            )
            resolved_df = self._link(feed, deduplicate_parsed(candidate_df, feed))
        else:
            referenced_keys = parsed_df.select(feed.parent_key).distinct()
            dispositions = referenced_keys.join(
                self._passed_on(feed).hint("merge"), feed.parent_key, "left"
            )
            dispositions = dispositions.fillna({"fate": Disposition.ORPHAN.value})
            missing_parents = stage(
                filter_by_disposition(
                    dispositions, Disposition.ORPHAN, Disposition.CASCADED
                )
            )
            candidate_df, passthrough_df = split_by_bitmap_filter(
                parsed_df, duplicate_keys, missing_parents.select(feed.parent_key)
            )
            resolved_df = self._join(
                feed, deduplicate_parsed(candidate_df, feed), missing_parents, "left"
            )
        return union_all([resolved_df, with_validity(passthrough_df, feed)]).fillna(
            {"fate": Disposition.LOADED.value}
        )

    def _link(self, feed: Table, df: DataFrame) -> DataFrame:
        """Add the ``fate`` column, derived from each row's parent."""
        if feed == PATIENTS:
            return df.withColumn("fate", lit(Disposition.LOADED.value))
        linked_df = self._join(feed, df, self._passed_on(feed), "left")
        return linked_df.fillna({"fate": Disposition.ORPHAN.value})

    def _passed_on(self, feed: Table) -> DataFrame:
        """Return each cleaned parent's key with the ``fate`` that its child rows inherit."""
        parent_df = self.patients if feed == APPOINTMENTS else self.appointments
        dispositions = parent_df.select(feed.parent_key, "fate")
        return dispositions.replace(
            Disposition.ORPHAN.value, Disposition.CASCADED.value, "fate"
        )

    def _join(
        self, feed: Table, df: DataFrame, parent_df: DataFrame, how: str
    ) -> DataFrame:
        # Raw key counts are an upper bound on cleaned ones, and raw data is far cheaper to scan.
        hot_keys = find_hot_groups(
            self.raw[feed.name], [field_values(feed)[feed.parent_key]]
        )
        return lookup(
            df, parent_df, [feed.parent_key], how, hot_keys, deal_by="row_seq"
        )
