"""Tests for incremental updates to persisted tables as the feeds change."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from clinicstar.jobs.backfill import MonthlyAppointments
from clinicstar.jobs.calendars import CalendarRevision, CalendarState
from clinicstar.jobs.corrections import CorrectedTreatments
from clinicstar.jobs.incremental import IncrementalStar
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.queries.changes import month_backfill, star_snapshot_diff
from clinicstar.schema import APPOINTMENTS, STAR_TABLES
from clinicstar.sources.changelog import ChangeLog, IncrementalCounts, expired_folders
from clinicstar.sources.tables import read_feeds, filter_by_arrival
from tests.support import (
    assert_matches,
    assert_same_rows,
    raw_feed,
    collect_rows,
    sql_result,
    table,
)

CUTOFF_DATE = date(2025, 7, 1)


def test_change_log_tracks_updates_and_deletes_across_base_snapshots(spark, tmp_path):
    schema = "id int, owner int"
    log = ChangeLog(spark, f"{tmp_path}/rows", schema, ["id"], versions_per_base=2)
    owner_counts = IncrementalCounts(spark, f"{tmp_path}/owners", "owner int")
    owner_counts.versions_per_base = 2
    snapshots = [
        [(1, 7), (2, 7)],
        [(1, 8), (2, 7)],
        [(1, 8), (3, None)],
        [(1, 7), (3, None)],
        [(2, 7)],
    ]
    owner_filter_df = table(spark, "owner int", [(7,)])
    for version, snapshot in enumerate(snapshots):
        log.revise(version, log.read(before=version), table(spark, schema, snapshot))
        owner_counts.add(version, log.changes(version))
        assert_same_rows(collect_rows(log.read()), snapshot)
        assert dict(collect_rows(owner_counts.read())) == Counter(
            owner for _, owner in snapshot
        )
        assert_same_rows(
            collect_rows(log.matching(owner_filter_df)),
            [row for row in snapshot if row[1] == 7],
        )
    assert_same_rows(collect_rows(log.read(before=4)), snapshots[3])
    assert_same_rows(collect_rows(log.changes(1)), [(1, 7, -1), (1, 8, 1)])
    assert {
        Path(folder).name[9] for folder in expired_folders(spark, log.folder)
    } == set("0123")


def test_small_changes_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), "id bigint", ["id"], versions_per_base=2)
    for version, row_count in enumerate([100_000, 1, 1, 100_000, 1]):
        log.overwrite_keys(version, spark.range(row_count))
    assert [path.name for path in tmp_path.glob("*-base")] == ["0000000004-base"]


def test_merge_matches_full_refresh_and_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    feeds = read_feeds(spark, odd_dir)
    first_batch = filter_by_arrival(feeds, before=CUTOFF_DATE)
    second_batch = filter_by_arrival(feeds, since=CUTOFF_DATE)

    def open_star() -> IncrementalStar:
        return IncrementalStar(spark, str(tmp_path))

    def assert_star_as_of(arrived_before: str | None) -> None:
        for name, df in open_star().read().items():
            assert_matches(
                cast_decimals_to_double(df), sql_result(name, odd_dir, arrived_before)
            )

    def raise_storage_error(*_, **__):
        raise OSError("the store is unreachable")

    open_star().merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(IncrementalCounts, "read", raise_storage_error)
        open_star().merge(second_batch)
    assert_star_as_of(str(CUTOFF_DATE))
    open_star().merge(second_batch)
    open_star().merge(first_batch)
    assert_star_as_of(None)
    assert all(log.changes(2).isEmpty() for log in open_star().tables.values())


def test_change_propagates_only_to_next_month_with_a_visit(spark, tmp_path):
    def visit(month: int, until: str = "", patient: int = 1) -> tuple:
        start_date = f"2025-{month:02d}-10"
        return (
            str(month),
            str(patient),
            "5",
            f"{start_date} 09:00",
            f"{until or start_date} 10:00",
        )

    calendar_state = CalendarState(spark, str(tmp_path))

    def ingest_and_get_flags(
        version: int, start: int, rows: list[tuple], is_new: bool = False
    ) -> dict:
        calendar_state.absorb(raw_feed(spark, APPOINTMENTS, rows, start), version)
        patients_df = table(spark, "patient_id bigint, is_new boolean", [(1, is_new)])
        visits_df = CalendarRevision(calendar_state, patients_df, version).visits()
        return dict(collect_rows(visits_df, "appointment_id", "has_overlap"))

    initial_visits = [
        visit(1, until="2025-02-20"),
        visit(2, until="2025-07-01"),
        visit(6),
        visit(9),
    ]
    all_overlap_flags = {1: False, 2: True, 6: True, 9: False}
    assert ingest_and_get_flags(0, 100, initial_visits) == all_overlap_flags
    assert ingest_and_get_flags(1, 200, [visit(4)]) == {4: True, 6: False}
    assert ingest_and_get_flags(2, 1, [visit(4, patient=2)]) == {6: True}
    assert ingest_and_get_flags(3, 300, [], is_new=True) == all_overlap_flags


def test_upsert_deduplicates_overlapping_correction_batches(spark, odd_dir, tmp_path):
    feeds = read_feeds(spark, odd_dir)
    store = CorrectedTreatments(spark, str(tmp_path))
    for batch in (
        filter_by_arrival(feeds, since=CUTOFF_DATE),
        feeds,
        filter_by_arrival(feeds, before=CUTOFF_DATE),
    ):
        store.upsert(batch["treatments"])
    assert_matches(
        cast_decimals_to_double(store.read()),
        sql_result("treatment_upsert_latest", odd_dir),
    )


def test_star_snapshot_diff_matches_diff_of_sql_snapshots(spark, odd_dir):
    expected = []
    for table_spec in STAR_TABLES:
        old, new = (
            {
                row[table_spec.key]: row
                for row in sql_result(table_spec.name, odd_dir, arrived_before)
            }
            for arrived_before in (str(CUTOFF_DATE), None)
        )
        expected += [
            (table_spec.name, key, "inserted", None) for key in new.keys() - old.keys()
        ]
        expected += [
            (table_spec.name, key, "deleted", None) for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                name for name in old[key] if old[key][name] != new[key][name]
            ):
                expected.append(
                    (table_spec.name, key, "updated", ",".join(changed_columns))
                )
    assert {change[2] for change in expected} == {"inserted", "deleted", "updated"}
    assert_same_rows(collect_rows(star_snapshot_diff(spark, odd_dir)), expected)


def test_backfill_rebuilds_selected_months_from_full_feeds(spark, odd_dir):
    def is_in_backfill_months(row: dict) -> bool:
        return row["appointment_month"] in ("2025-05", "2025-06")

    unchanged_rows = [
        row
        for row in sql_result("dim_appointment", odd_dir, str(CUTOFF_DATE))
        if not is_in_backfill_months(row)
    ]
    backfilled_rows = [
        row
        for row in sql_result("dim_appointment", odd_dir)
        if is_in_backfill_months(row)
    ]
    assert_matches(month_backfill(spark, odd_dir), unchanged_rows + backfilled_rows)


def test_backfill_can_clear_a_month_without_modifying_other_partitions(
    spark, odd_dir, empty_dir, tmp_path
):
    def get_other_partition_mtimes() -> dict[Path, int]:
        files = (
            path for path in tmp_path.glob("*/*.parquet") if "=2025-03" not in str(path)
        )
        return {path: path.stat().st_mtime_ns for path in files}

    def get_stored_months() -> set[str]:
        return {month for (month,) in collect_rows(store.read(), "appointment_month")}

    store = MonthlyAppointments(spark, str(tmp_path))
    feeds = read_feeds(spark, odd_dir)
    store.store(feeds)
    initial_mtimes = get_other_partition_mtimes()
    initial_months = get_stored_months()
    initial_count = store.read().count()
    store.restate(feeds, ["2025-03"])
    assert store.read().count() == initial_count
    store.restate(read_feeds(spark, empty_dir), ["2025-03", "2030-01"])
    assert (
        initial_months - get_stored_months() == {"2025-03"}
        and get_other_partition_mtimes() == initial_mtimes
    )
