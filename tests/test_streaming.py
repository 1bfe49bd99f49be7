"""Streaming job tests covering out-of-order input and replay of an already written batch."""

import os
import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS, Table
from clinicstar.streaming.appointments import (
    DailyAppointments,
    FrequentVisitorAlerts,
    OverlapAlerts,
)
from clinicstar.streaming.base import StreamJob, watch_feeds
from clinicstar.streaming.cleaning import CleanTreatments, QualityMonitor
from clinicstar.streaming.costs import VisitCosts
from clinicstar.streaming.ingest import FileIngest, watch_csv_files
from tests.support import assert_same_rows, raw_feed, collect_rows


def process_available(
    job: StreamJob, streams: dict, *, crash_first: bool = False
) -> None:
    """Process available input, optionally crashing once between a batch's writes and its commit."""
    if crash_first:
        original_apply = job.apply

        def apply_and_crash(batch, version):
            original_apply(batch, version)
            raise OSError("the machine is gone")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "apply", apply_and_crash)
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                job.start(streams, availableNow=True).awaitTermination()
    job.start(streams, availableNow=True).awaitTermination()


@pytest.fixture
def root(tmp_path: Path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes test rows, numbered from ``start_seq``, and runs a job on them."""

    def send_batch(
        job: StreamJob, start_seq: int, batch: dict[Table, list], **options
    ) -> None:
        for feed, rows in batch.items():
            raw_feed(spark, feed, rows, start_seq).write.parquet(
                f"{tmp_path}/{feed.name}/{start_seq}"
            )
        process_available(job, watch_feeds(spark, str(tmp_path), *batch), **options)

    return send_batch


@pytest.fixture
def patients(spark):
    return raw_feed(
        spark, PATIENTS, [(str(n), "ann", "1980-01-01", None) for n in (1, 2)]
    )


def make_visit(
    visit_id: int, start: str, end: str, patient: int = 1, day: str = "2024-12-30"
) -> tuple:
    return str(visit_id), str(patient), "5", f"{day} {start}", f"{day} {end}"


def treatment(treatment_id: int, appointment_id: int, cost: str | None) -> tuple:
    return str(treatment_id), str(appointment_id), "Scan", "10", cost


def test_late_row_with_lower_row_seq_replaces_stored_row(spark, root, send):
    job = CleanTreatments(spark, root)
    send(job, 100, {TREATMENTS: [treatment(1, 1, "5"), treatment(2, 1, "6")]})
    send(
        job,
        1,
        {TREATMENTS: [treatment(1, 1, "7"), treatment(2, 1, "-1")]},
        crash_first=True,
    )
    stored_rows = collect_rows(job.read(), "treatment_id", "cost", "row_seq")
    assert sorted(stored_rows) == [(1, 7, 1), (2, 6, 101)]


def test_quality_counts_accumulate_across_batches(spark, root, send):
    job = QualityMonitor(spark, root)
    send(job, 1, {TREATMENTS: [treatment(1, 1, "5"), treatment(2, 1, None)]})
    send(
        job,
        9,
        {TREATMENTS: [treatment(1, 1, "5"), treatment(3, 1, "$5")]},
        crash_first=True,
    )
    assert collect_rows(job.read()) == [("treatments", date(2025, 1, 1), 4, 1, 2, 0.5)]


def test_superseded_appointment_is_retracted_from_daily_totals(spark, root, send):
    job = DailyAppointments(spark, root)
    send(job, 100, {APPOINTMENTS: [make_visit(1, "09:00", "10:00", day="2024-12-31")]})
    assert collect_rows(job.read()) == [(date(2024, 12, 31), 1, 60.0, 0)]
    send(job, 1, {APPOINTMENTS: [make_visit(1, "09:00", "09:00:30")]}, crash_first=True)
    assert collect_rows(job.read()) == [(date(2024, 12, 30), 1, 0.5, 1)]


def test_frequent_visitor_alert_is_raised_and_retracted(spark, root, send, patients):
    job = FrequentVisitorAlerts(spark, root, patients, threshold=1)
    orphan_visits = [make_visit(n, "09:00", "10:00", patient=9) for n in (8, 9)]
    matched_visits = [make_visit(1, "11:00", "12:00"), make_visit(2, "09:00", "10:00")]
    send(job, 100, {APPOINTMENTS: [*matched_visits, *orphan_visits]})
    assert collect_rows(job.read()) == [(1, "2024-12", 2, datetime(2024, 12, 30, 11))]
    send(
        job,
        1,
        {APPOINTMENTS: [make_visit(2, "09:00", "10:00", patient=2)]},
        crash_first=True,
    )
    assert job.read().isEmpty()


def test_late_visit_between_overlapping_visits_replaces_their_alert(
    spark, root, send, patients
):
    job = OverlapAlerts(spark, root, patients)
    send(
        job,
        1,
        {
            APPOINTMENTS: [
                make_visit(1, "09:00", "12:00"),
                make_visit(3, "11:00", "13:00"),
            ]
        },
    )
    send(job, 9, {APPOINTMENTS: [make_visit(2, "10:00", "10:15")]}, crash_first=True)
    assert collect_rows(job.read()) == [(2, 1, 1, 15.0)]
    raised = (2, 1, 1, 15.0, 1)
    retracted = (3, 1, 1, 60.0, -1)
    assert_same_rows(collect_rows(job.raised_and_withdrawn(1)), [raised, retracted])


def test_treatments_are_buffered_until_appointment_arrives_and_can_be_reassigned(
    spark, root, send
):
    job = VisitCosts(spark, root)
    treatments = [treatment(1, 1, "5"), treatment(2, 2, "0.5")]
    send(
        job,
        100,
        {
            APPOINTMENTS: [make_visit(1, "09:00", "10:00", patient=2)],
            TREATMENTS: treatments,
        },
    )
    assert collect_rows(job.held(), "appointment_id") == [(2,)]
    visits = [make_visit(1, "09:00", "10:00"), make_visit(2, "09:00", "10:00")]
    send(
        job,
        1,
        {APPOINTMENTS: visits, TREATMENTS: [treatment(1, 2, "7")]},
        crash_first=True,
    )
    assert sorted(collect_rows(job.read())) == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 7.5, 3.75, 2, 20),
    ]
    assert job.held().isEmpty()


def test_each_file_is_ingested_exactly_once(spark, root, tmp_path):
    for feed in (PATIENTS, APPOINTMENTS, TREATMENTS):
        (tmp_path / feed.name).mkdir()
    job = FileIngest(spark, root)
    (tmp_path / "patients/a.csv").write_text(
        "dob,patient_id\n1980-01-01,1\nx,2,long\nNA,3\n"
    )
    process_available(job, watch_csv_files(spark, str(tmp_path)))
    (tmp_path / "patients/b.csv").write_text("patient_id\n4\n")
    (tmp_path / "treatments/a.csv").write_text("cost\n")
    process_available(job, watch_csv_files(spark, str(tmp_path)), crash_first=True)
    assert sorted(collect_rows(job.read())) == [
        ("patients", "a.csv", 2, 1, 5),
        ("patients", "b.csv", 1, 0, 3),
        ("treatments", "a.csv", 0, 0, 0),
    ]
    records = collect_rows(
        job.records(PATIENTS), "file_name", "record_no", "patient_id"
    )
    assert sorted(records) == [("a.csv", 1, "1"), ("a.csv", 2, "3"), ("b.csv", 1, "4")]


def test_file_with_year_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    def backdate_files(directory: Path) -> None:
        for path in directory.iterdir():
            os.utime(path, (time.time() - 365 * 86_400,) * 2)

    cleaning = CleanTreatments(spark, f"{tmp_path}/a")
    ingest = FileIngest(spark, f"{tmp_path}/b")
    for batch_id in (1, 2):
        batch_dir = tmp_path / f"tables/treatments/{batch_id}"
        raw_feed(
            spark, TREATMENTS, [treatment(batch_id, 1, "5")], batch_id
        ).write.parquet(str(batch_dir))
        for feed in (PATIENTS, APPOINTMENTS, TREATMENTS):
            (tmp_path / f"files/{feed.name}/{batch_id}").mkdir(parents=True)
        (tmp_path / f"files/patients/{batch_id}/a.csv").write_text(
            f"patient_id\n{batch_id}\n"
        )
        if batch_id == 2:
            backdate_files(batch_dir)
            backdate_files(tmp_path / "files/patients/2")
        for _ in range(batch_id):
            process_available(
                cleaning, watch_feeds(spark, f"{tmp_path}/tables", TREATMENTS)
            )
            process_available(ingest, watch_csv_files(spark, f"{tmp_path}/files"))
    assert sorted(collect_rows(cleaning.read(), "treatment_id")) == [(1,), (2,)]
    assert sorted(collect_rows(ingest.records(PATIENTS), "patient_id")) == [
        ("1",),
        ("2",),
    ]


def test_stream_logs_ignored_hidden_files(spark, tmp_path, caplog):
    (tmp_path / "treatments").mkdir()
    (tmp_path / "treatments/_b.parquet").write_text("data")
    watch_feeds(spark, str(tmp_path), TREATMENTS)
    assert "_b.parquet" in caplog.text
