"""Tests for file ingestion, Bronze, CSV tables and file-based jobs. All data is synthetic."""

import csv
import gzip
import json
import os
import random
import subprocess
import sys
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from clinicstar.cli import main
from clinicstar.jobs.batch import run_batch
from clinicstar.jobs.staged_load import load_staged_files
from clinicstar.plans.cleaning import MissingColumnsError
from clinicstar.queries import quality
from clinicstar.schema import AMOUNT, DIM_PATIENT, STAR_TABLES
from clinicstar.sources.audit import AuditLog
from clinicstar.sources.csv_files import CsvFiles, join_quoted_lines
from clinicstar.sources.csv_tables import write_report, write_summary
from clinicstar.sources.gold import Warehouse
from clinicstar.sources.lake import Lake
from clinicstar.sources.lines import read_lines
from clinicstar.sources.silver import Silver
from tests.support import assert_same_rows, collect_rows, settings, table

DELIVERY = {
    "patients/b.csv": "patient_id,patient_name,dob,gender\n1,later copy,1980-01-01,f\n2,bo,??,m\n",
    "patients/a.csv": '\n"dob",patient_name,patient_id\n1980-01-01,"lee, ann",1.0\n1,2,3,\n',
    "appointments/a.csv": (
        "appointment_id,patient_id,doctor_id,start_time,end_time\r\n"
        "1,1,5,2025-01-01 10:00,2025-01-01 11:30\r\n"
        "2,2,5,2025-01-01 10:00,2025-01-01 11:30\r\n"
    ),
    "treatments/a.csv": (
        "treatment_id,appointment_id,treatment_type,duration_minutes,cost\n"
        "1,1,Scan,10,100\n2,1,Scan,30,200\n3,2,Scan,10,5\n4,9,Scan,10,5\n5,1"
    ),
}
EXPECTED_METRICS = (10, 7, 5, 2, 1, 1, 1, 1, 150.0, 90.0, 10.0, 199.0)


def write_delivery(folder: Path, files: dict[str, str]) -> dict[str, str]:
    """Write the input files and return a mapping of feed name to directory."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    feeds = {name.split("/")[0] for name in files}
    return {feed: str(folder / feed) for feed in feeds}


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    texts = ["x" * (n % 17) + str(n) * (n % 3) for n in range(3000)]
    feed_paths = write_delivery(tmp_path, {"patients/a.csv": "\n".join(texts) + "\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, feed_paths)
    assert sorted(collect_rows(lines, "line_no", "line_text")) == list(
        enumerate(texts, 1)
    )


def test_reads_feed_from_single_compressed_file(spark, tmp_path):
    path = tmp_path / "all.csv.gz"
    path.write_bytes(gzip.compress("﻿a\nb\n".encode()))
    expected = [("patients", "all.csv.gz", 1, "a"), ("patients", "all.csv.gz", 2, "b")]
    assert_same_rows(collect_rows(read_lines(spark, {"patients": str(path)})), expected)


def test_glob_distinguishes_same_file_name_in_different_directories(spark, tmp_path):
    write_delivery(tmp_path, {"north/patients.csv": "a\n", "south/patients.csv": "b\n"})
    lines = read_lines(spark, {"patients": f"{tmp_path}/*th/patients.csv"})
    expected = [("north/patients.csv", 1, "a"), ("south/patients.csv", 1, "b")]
    assert_same_rows(collect_rows(lines.drop("feed")), expected)


def test_skips_rows_with_extra_fields_and_pads_short_rows(
    spark, either_layout, tmp_path
):
    lines = [
        "gender,patient_id,gender",
        "f,1,m",
        " ",
        "NA",
        "f,3,m,",
        '"a ""b"", c","",x',
        "\\,5,",
    ]
    files = CsvFiles(
        read_lines(spark, write_delivery(tmp_path, {"patients/a": "\n".join(lines)}))
    )
    records = sorted(collect_rows(files.records(), "record_no", "gender", "patient_id"))
    assert records == [
        (1, "f", "1"),
        (2, None, None),
        (3, 'a "b", c', None),
        (4, "\\", "5"),
    ]
    malformed = sorted(
        collect_rows(files.bad_lines(), "line_no", "found_fields", "outcome")
    )
    assert malformed == [(4, 1, "padded"), (5, 4, "skipped")]


def test_join_quoted_lines_reassembles_multiline_records(
    spark, either_layout, tmp_path
):
    text = 'patient_id,patient_name\n1,"a\n\n""b"", c\nd"\n2,"e"\n"3\n","\nf"\n'
    lines = join_quoted_lines(
        read_lines(spark, write_delivery(tmp_path, {"patients/a": text}))
    )
    records = sorted(
        collect_rows(CsvFiles(lines).records(), "patient_id", "patient_name")
    )
    assert records == [("1", 'a\n\n"b", c\nd'), ("2", "e"), ("3\n", "\nf")]


@pytest.mark.parametrize("stray", ['o"neil', '"unclosed'])
def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path, stray):
    def make_names(count: int) -> list[str]:
        return [stray, *(f"name {n}" for n in range(count))]

    cases = {
        "short": make_names(3),
        "long": make_names(20_000),
        "quoted later": [*make_names(3), '"a\nb"', "c"],
    }
    files = {
        f"patients/{name}": "\n".join(["patient_name", *rows])
        for name, rows in cases.items()
    }
    lines = join_quoted_lines(read_lines(spark, write_delivery(tmp_path, files)))
    records = collect_rows(
        CsvFiles(lines).records(), "file_name", "record_no", "patient_name"
    )
    cases["quoted later"][-2] = "a\nb"
    expected = [
        (name, *row) for name, rows in cases.items() for row in enumerate(rows, 1)
    ]
    assert_same_rows(records, expected)


def test_reads_multiline_records_from_stdlib_csv_writer(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        ["x" + "".join(rng.choices('",\na', k=6)) for _ in range(2)] for _ in range(300)
    ]
    rows += [['\n"', ",\n"], ["\n,", "\n"]]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [["patient_name", "gender"], *rows]
        )
    lines = join_quoted_lines(read_lines(spark, {"patients": str(tmp_path)}))
    records = CsvFiles(lines).records().orderBy("record_no")
    assert collect_rows(records, "patient_name", "gender") == list(map(tuple, rows))


def test_scorecard_attributes_records_to_source_files(spark, tmp_path):
    files = DELIVERY | {"patients/empty.csv": "patient_id\n"}
    read_lines(spark, write_delivery(tmp_path, files)).write.parquet(
        f"{tmp_path}/feed_lines.parquet"
    )
    assert sorted(collect_rows(quality.file_scorecard(spark, str(tmp_path)))) == [
        ("appointments", "a.csv", 2, 0, 0, 1, 0, 1, 0.5),
        ("patients", "a.csv", 1, 0, 0, 0, 0, 1, 1.0),
        ("patients", "b.csv", 2, 1, 1, 0, 0, 0, 0.0),
        ("patients", "empty.csv", 0, 0, 0, 0, 0, 0, None),
        ("treatments", "a.csv", 5, 1, 0, 1, 1, 2, 0.4),
    ]


def test_staged_load_dry_run_reports_rejects_duplicates_and_orphans(spark, tmp_path):
    files = {
        "dim_doctor/a": "DOCTOR_ID\n5\n5.0\nfive\n",
        "dim_patient/a": "patient_id,patient_name\n1,Ann\n2,NULL\n",
        "dim_appointment/a": DELIVERY["appointments/a.csv"],
        "fact_treatment/a": DELIVERY["treatments/a.csv"],
    }
    lines = read_lines(spark, write_delivery(tmp_path, files)).withColumnRenamed(
        "feed", "gold_table"
    )
    lines.write.parquet(f"{tmp_path}/stage_lines.parquet")
    assert sorted(collect_rows(quality.staged_row_rejects(spark, str(tmp_path)))) == [
        ("dim_doctor", "a", 4, "five", "bad_doctor_id"),
        ("dim_patient", "a", 3, "2,NULL", "missing_patient_name"),
    ]
    violations = quality.staged_constraint_violations(spark, str(tmp_path))
    assert sorted(collect_rows(violations.filter("violations > 0"))) == [
        ("dim_appointment", "fk_patient_id", 1),
        ("dim_doctor", "pk_doctor_id", 1),
        ("fact_treatment", "fk_appointment_id", 1),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " pad\t",
        "NULL",
        "None",
        '"',
        '""',
        '"a"',
        "a,b",
        "\\",
        'a\\"',
        "#x",
        "é𠮷",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "\0", "﻿a", "text", "long " * 5000]
    other_values = (2**63 - 1, Decimal("0.000000001"), 1 / 3, date(1, 1, 1), True)
    rows = [
        (text, datetime(2025, 3, 9, 2, 30, 0, n), *other_values)
        for n, text in enumerate(texts)
    ]
    rows.append((None,) * 7)
    schema = f"text string, at timestamp_ntz, id bigint, n {AMOUNT}, x double, day date, ok boolean"
    stored_df = write_report(table(spark, schema, rows), str(tmp_path))
    assert sorted(collect_rows(stored_df), key=repr) == sorted(rows, key=repr)


def test_csv_tables_use_standard_dialect(spark, tmp_path):
    df = table(
        spark, f"a string, b string, c {AMOUNT}", [('say "hi"', None, Decimal("62.50"))]
    )
    write_summary(df, str(tmp_path))
    (csv_path,) = tmp_path.glob("*.csv")
    assert csv_path.read_text() == 'a,b,c\n"say ""hi""",,62.5\n'


def test_batch_rerun_returns_same_metrics_and_appends_audit_record(spark, tmp_path):
    feed_paths = write_delivery(tmp_path, DELIVERY)
    lake = Lake(str(tmp_path / "lake"))
    for _ in range(2):
        assert collect_rows(run_batch(spark, **feed_paths, output_root=lake.root)) == [
            EXPECTED_METRICS
        ]
    assert collect_rows(Silver(spark, lake).read(DIM_PATIENT), "patient_name") == [
        ("Lee, Ann",)
    ]
    audit = sorted(collect_rows(AuditLog(spark, lake.audit_log).read()))
    assert [record[:9] for record in audit] == [
        (1, *EXPECTED_METRICS[:8]),
        (2, *EXPECTED_METRICS[:8]),
    ]


def test_column_missing_from_all_files_fails_run_after_profiling(spark, tmp_path):
    files = {name: text.replace("cost", "Cost") for name, text in DELIVERY.items()}
    with pytest.raises(MissingColumnsError, match="^treatments lacks cost$"):
        run_batch(
            spark, **write_delivery(tmp_path, files), output_root=str(tmp_path / "lake")
        )
    (profile_path,) = (tmp_path / "lake/reports/input_profile").glob("*.csv")
    assert "treatments,5,cost," in profile_path.read_text()
    assert not (tmp_path / "lake/silver").exists()


def test_diagnostics_trace_dropped_records_to_source_file_and_line(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    feed_paths = write_delivery(tmp_path, DELIVERY)
    metrics = run_batch(spark, **feed_paths, output_root=lake.root, diagnostics=True)
    assert collect_rows(metrics) == [EXPECTED_METRICS]

    def read_sorted_rows(path: str, *columns: str) -> list[tuple]:
        return sorted(collect_rows(spark.read.parquet(path), *columns))

    lineage_columns = ["table_name", "file_name", "line_no"]
    assert read_sorted_rows(
        lake.quarantine("feed_rows"), *lineage_columns, "fate", "reason"
    ) == [
        ("appointments", "a.csv", 3, "orphan", None),
        ("patients", "b.csv", 2, "duplicate", None),
        ("patients", "b.csv", 3, "invalid", "bad_dob"),
        ("treatments", "a.csv", 4, "cascaded", None),
        ("treatments", "a.csv", 5, "orphan", None),
        ("treatments", "a.csv", 6, "invalid", "bad_treatment_type"),
    ]
    invalid_dates = read_sorted_rows(
        lake.report("invalid_dates"), *lineage_columns, "raw_value"
    )
    assert invalid_dates == [("patients", "b.csv", 3, "??")]
    malformed = read_sorted_rows(
        lake.quarantine("bad_lines"), "feed", "line_no", "outcome"
    )
    assert malformed == [("patients", 4, "skipped"), ("treatments", 6, "padded")]
    headers = read_sorted_rows(
        lake.report("file_headers"), "missing_columns", "feed", "file_name"
    )
    assert headers[-1] == ("gender", "patients", "a.csv")


def test_staged_load_maps_columns_by_name_and_rejects_invalid_rows(spark, tmp_path):
    lines = [
        "COST,desk,Treatment_Id,appointment_id,treatment_type,IS_HIGH_COST_OUTLIER",
        "-1.005,x,1,7, N/A,TRUE,surplus",
        '"None",x,1,7',
        "1e10,x,2,7",
        "1,x,3,NULL",
        "1,x,4,7,Scan,yes",
    ]
    write_delivery(tmp_path / "stage", {"fact_treatment/a.csv": "\n".join(lines)})
    warehouse = Warehouse.named_after(spark, Lake(str(tmp_path / "lake")))
    rejected_df = load_staged_files(str(tmp_path / "stage"), warehouse)
    reasons = ["bad_cost", "missing_appointment_id", "bad_is_high_cost_outlier"]
    expected_rejects = [
        ("a.csv", line_no, reason) for line_no, reason in enumerate(reasons, 4)
    ]
    assert (
        sorted(collect_rows(rejected_df, "file_name", "line_no", "rejection"))
        == expected_rejects
    )
    gold = warehouse.read_star()
    expected_facts = [
        (1, 7, " N/A", None, Decimal("-1.01"), True, None),
        (1, 7, *[None] * 5),
    ]
    assert_same_rows(collect_rows(gold["fact_treatment"]), expected_facts)
    for spec in STAR_TABLES:
        assert gold[spec.name].dtypes == [
            (f.name, f.declared_type) for f in spec.fields
        ]


def test_gold_is_written_under_relative_lake_path(spark, tmp_path):
    write_delivery(tmp_path / "stage", {"dim_doctor/a.csv": "doctor_id\n5\n"})
    lake = Lake(os.path.relpath(tmp_path / "my lake"))
    for name in ("first_catalog", "second_catalog"):
        load_staged_files(
            os.path.relpath(tmp_path / "stage"), Warehouse(spark, lake, name)
        )
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/my lake/gold/dim_doctor")
        ) == [(5, None)]


def test_warehouse_name_cannot_be_reused_for_another_lake(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, Lake(f"{tmp_path}/my lake"), "taken").create()
    with pytest.raises(ValueError, match="another lake"):
        Warehouse(spark, Lake(f"{tmp_path}/other"), "taken").create()


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    feeds = [
        f"--{feed}={folder}"
        for feed, folder in write_delivery(tmp_path, DELIVERY).items()
    ]
    options = [
        f"--output={tmp_path}/lake",
        "--warehouse=from_cli",
        "--silver-format=csv",
    ]
    roots = [f"--bronze-root={tmp_path}/cold", f"--silver-root={tmp_path}/shared"]
    assert main(["run", *feeds, *options, *roots]) == 0
    assert (tmp_path / "cold/feed_lines").is_dir() and (
        tmp_path / "shared/dim_doctor"
    ).is_dir()
    stages = spark.read.parquet(f"{tmp_path}/lake/reports/run_log").filter(
        "seconds > 0"
    )
    expected = {"bronze": None, "extract": 10, "clean": 7, "silver": 5, "gold": 5}
    assert dict(collect_rows(stages, "stage", "rows")) == expected
    assert (
        tuple(json.loads(capsys.readouterr().out.splitlines()[0]).values())
        == EXPECTED_METRICS
    )
    assert (
        spark.sql("SELECT sum(cost) FROM from_cli_gold.fact_treatment").first()[0]
        == 300
    )
    assert spark.table("from_cli_gold.etl_audit_log").count() == 1
    assert all(
        spark.catalog.databaseExists(f"from_cli_{layer}")
        for layer in ("bronze", "silver")
    )
    assert (tmp_path / "lake/reports/signup_cohorts").is_dir()

    median_sql = "SELECT percentile_cont(0.5) WITHIN GROUP (ORDER BY cost) AS m FROM fact_treatment"
    options = ["--warehouse=attached_later", f"--output={tmp_path}/median"]
    assert main(["sql", f"{tmp_path}/lake", median_sql, *options]) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/median")) == [(150.0,)]
    assert spark.catalog.currentDatabase() == "default"
    assert main(["sql", f"{tmp_path}/no_lake", median_sql]) == 1


def test_cli_lists_and_runs_queries(spark, small_dir, capsys):
    assert main(["queries"]) == main(["query", "dim_doctor", small_dir]) == 0
    stdout = capsys.readouterr().out
    assert "care_episodes: " in stdout and "Doctor 900" in stdout


def test_export_persists_after_cli_exits(small_dir, tmp_path):
    args = ["query", "treatment_detail_export", small_dir, f"--output-root={tmp_path}"]
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "clinicstar", *args], cwd=repo_root, check=True
    )
    assert list(tmp_path.glob("reports/treatment_details/*/*.parquet"))
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["query", "dim_doctor", *args[2:]])
