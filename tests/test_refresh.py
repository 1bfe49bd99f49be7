"""Tests for refresh reruns, audit logging and recovery after a failure."""

from datetime import datetime

import pytest

from clinicstar.jobs.refresh import last_run_figures, refresh
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.queries.warehouse import audit_log_append
from clinicstar.schema import RUN_COUNTERS
from clinicstar.sources import audit
from clinicstar.sources.audit import AuditLog
from clinicstar.sources.lake import Lake
from clinicstar.sources.silver import Silver, InconsistentStarError
from clinicstar.sources.tables import read_feeds
from tests.support import assert_matches, collect_rows, sql_result


def test_each_run_appends_its_own_counters(spark, odd_dir):
    first, second = sorted(audit_log_append(spark, odd_dir).collect())
    assert (first.audit_id, second.audit_id) == (
        1,
        2,
    ) and first.created_at <= second.created_at
    for record, arrived_before in ((first, "2025-07-01"), (second, None)):
        counters = {name: record[name] for name in RUN_COUNTERS}
        assert [counters] == sql_result("etl_metrics", odd_dir, arrived_before)


def test_audit_append_is_idempotent_with_monotonic_timestamps(
    spark, tmp_path, monkeypatch
):
    audit_log = AuditLog(spark, str(tmp_path / "audit"))
    counters = spark.range(1).selectExpr([f"id AS {name}" for name in RUN_COUNTERS])
    audit_log.append(counters, "first")
    monkeypatch.setattr(audit, "utc_now", lambda: datetime(2000, 1, 1))
    audit_log.append(counters, "first")
    audit_log.append(counters, "second")
    first, second = sorted(
        collect_rows(audit_log.read(), "audit_id", "run_id", "created_at")
    )
    assert second == (2, "second", first[2])


def test_partial_refresh_is_detected_and_resumes_from_failed_table(
    spark, small_dir, odd_dir, tmp_path, monkeypatch
):
    lake = Lake(str(tmp_path))
    silver = Silver(spark, lake)
    audit_log = AuditLog(spark, lake.audit_log)
    refresh(read_feeds(spark, small_dir), lake)
    original_write = Silver.write
    attempts = []
    metrics = collect_rows(last_run_figures(spark, lake))

    def fail_first_appointment_write(self, table, rows, run_id):
        attempts.append(table.name)
        if table.name == "dim_appointment" and attempts.count(table.name) == 1:
            raise OSError("the store is unreachable")
        original_write(self, table, rows, run_id)

    monkeypatch.setattr(Silver, "write", fail_first_appointment_write)
    with pytest.raises(OSError, match="unreachable"):
        refresh(read_feeds(spark, odd_dir), lake, run_id="2025-07-01T00:00")
    assert (
        audit_log.read().count() == 1
        and collect_rows(last_run_figures(spark, lake)) == metrics
    )
    with pytest.raises(InconsistentStarError):
        silver.read_star()

    refresh(read_feeds(spark, odd_dir), lake, run_id="2025-07-01T00:00")
    assert attempts[4:] == ["dim_appointment"] and audit_log.read().count() == 2
    for name, df in silver.read_star().items():
        assert_matches(cast_decimals_to_double(df), sql_result(name, odd_dir))
