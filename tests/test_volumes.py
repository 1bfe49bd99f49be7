"""Shuffle and storage volumes when only a few rows need to be joined or deduplicated."""

from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clinicstar.jobs.corrections import CorrectedTreatments
from clinicstar.jobs.deliveries import CleanedFeedStore
from clinicstar.operators.ranges import within_ranges_of
from clinicstar.operators.sifting import split_by_bitmap_filter
from clinicstar.operators.sizing import Limit
from clinicstar.plans.cleaning import standardise, valid_rows
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.profiling import column_profile
from clinicstar.plans.star import dim_appointment, fact_treatment
from clinicstar.schema import APPOINTMENTS, FACT_TREATMENT, PATIENTS, TREATMENTS
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.lake import Lake
from clinicstar.sources.scratch import stage
from clinicstar.sources.silver import Silver
from tests.support import assert_same_rows, raw_feed, collect_rows, settings, table

ROWS = 20_000
# Lower bound on the size of a full-table shuffle, since each row contains a 64-byte hash.
TABLE_BYTES = 64 * ROWS
PADDING_EXPR = "sha2(string(id), 512)"


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    conf = {
        Limit.SMALL_INPUT_BYTES.setting: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_bitmap_filter_matches_null_negative_and_extreme_keys(spark, as_if_large):
    keys = [(None, "a"), (-1, None), (2**63 - 1, "a"), (63, "b")]
    others = [(62, "b"), (63, "a")]
    df, keys_df = (
        table(spark, "id bigint, kind string", rows) for rows in (keys + others, keys)
    )
    for actual_df, expected in zip(
        split_by_bitmap_filter(df, keys_df), (keys, others), strict=True
    ):
        assert_same_rows(collect_rows(actual_df), expected)


def test_large_lookup_does_not_shuffle_unrelated_stored_rows(
    spark, as_if_large, tmp_path
):
    changelog = ChangeLog(
        spark, str(tmp_path), "id bigint, owner bigint, note string", ["id"]
    )
    df = spark.range(ROWS).selectExpr(
        "id", "2 * id AS owner", f"{PADDING_EXPR} AS note"
    )
    changelog.overwrite_keys(0, df)
    old_df = df.filter("id IN (1, 5)")
    changelog.revise(1, old_df, old_df.withColumn("owner", expr("if(id = 1, 100, 7)")))
    owners_df = spark.range(2 * ROWS).filter("id % 2 = 1 OR id < 4").toDF("owner")
    bytes_before = shuffled_bytes(spark)
    assert sorted(row[:2] for row in collect_rows(changelog.matching(owners_df))) == [
        (0, 0),
        (5, 7),
    ]
    assert shuffled_bytes(spark) - bytes_before < TABLE_BYTES / 2


def test_range_filter_is_built_without_shuffling_keys(spark):
    keys_df = spark.range(0, 10**6, 2).union(spark.range(10**15, 10**15 + 1))
    bytes_before = shuffled_bytes(spark)
    condition = within_ranges_of(keys_df, "id")
    assert shuffled_bytes(spark) - bytes_before < 200_000
    assert keys_df.filter(~condition).isEmpty()
    assert spark.range(10**6, 10**15, 10**12).filter(condition).isEmpty()


def raw_treatments(spark, start_id: int = 0) -> DataFrame:
    """Build synthetic treatments for visit 1.

    Rows 2 and 3 reference other visits, row 5 duplicates the ID of row 4, and row 6 is invalid.
    """
    return spark.range(start_id, start_id + ROWS).selectExpr(
        "id AS row_seq",
        "string(if(id = 5, 4, id)) AS treatment_id",
        "string(if(id IN (2, 3), id, 1)) AS appointment_id",
        f"{PADDING_EXPR} AS treatment_type",
        "'10' AS duration_minutes",
        "if(id = 6, 'free', '5') AS cost",
        "timestamp_ntz'2025-01-01' AS received_at",
    )


def test_cleaning_shuffles_only_duplicates_and_orphans(spark, as_if_large):
    visits = [(id_, id_, "1", "2025-01-01 09:00", "2025-01-01 10:00") for id_ in "12"]
    feeds = CleanFeeds(
        {
            "patients": raw_feed(spark, PATIENTS, [("1", "Ann", "1980-01-01", "f")]),
            "appointments": raw_feed(spark, APPOINTMENTS, visits),
            "treatments": raw_treatments(spark),
        }
    )
    bytes_before = shuffled_bytes(spark)
    outcomes = collect_rows(feeds.accounted(TREATMENTS), "row_seq", "fate")
    assert shuffled_bytes(spark) - bytes_before < TABLE_BYTES / 2
    rejected = {2: "cascaded", 3: "orphan", 6: "invalid"}
    assert sorted(outcomes) == [
        (seq, rejected.get(seq, "loaded")) for seq in range(ROWS) if seq != 5
    ]


def test_silver_uses_less_storage_than_plain_parquet(spark, tmp_path):
    def get_parquet_bytes(subdir: str) -> int:
        return sum(
            path.stat().st_size for path in (tmp_path / subdir).rglob("*.parquet")
        )

    treatments_df = valid_rows(raw_treatments(spark), TREATMENTS)
    fact_df = fact_treatment(treatments_df, None, datetime(2025, 1, 1))
    fact_df.write.parquet(f"{tmp_path}/plain")
    Silver(spark, Lake(f"{tmp_path}/lake")).write(FACT_TREATMENT, fact_df, "first")
    assert 0 < get_parquet_bytes("lake") < 0.7 * get_parquet_bytes("plain")


def test_visit_duration_and_month_are_not_shuffled(spark, capsys):
    raw_df = raw_feed(
        spark, APPOINTMENTS, [("9", "1", "1", "2025-01-01 09:00", "2025-01-01 10:00")]
    )
    visits_df = stage(standardise(valid_rows(raw_df, APPOINTMENTS), APPOINTMENTS))
    dim_df = dim_appointment(visits_df, valid_rows(raw_treatments(spark), TREATMENTS))
    dim_df.explain()
    _, shuffle_plan = capsys.readouterr().out.split("Exchange", 1)
    assert (
        "appointment_month" not in shuffle_plan
        and "visit_duration_minutes" not in shuffle_plan
    )
    assert collect_rows(dim_df, "visit_duration_minutes", "appointment_month") == [
        (60.0, "2025-01")
    ]


def test_batch_merge_shuffles_only_rows_with_duplicate_ids(
    spark, as_if_large, tmp_path
):
    store = CleanedFeedStore(spark, str(tmp_path), TREATMENTS)
    bytes_before = shuffled_bytes(spark)
    later_df = raw_treatments(spark, ROWS - 1).withColumn("row_seq", col("row_seq") + 1)
    store.absorb(later_df, 0)
    changes = collect_rows(store.absorb(raw_treatments(spark), 1), "row_seq", "sign")
    assert shuffled_bytes(spark) - bytes_before < TABLE_BYTES
    assert sorted(changes) == [(seq, 1) for seq in range(ROWS) if seq not in (5, 6)] + [
        (ROWS, -1)
    ]


def test_column_profile_does_not_expand_rows_per_column(spark, capsys):
    profile_df = column_profile({"treatments": raw_treatments(spark)})
    profile_df.explain()
    assert "Expand" not in capsys.readouterr().out
    counts = {row[1]: row[2:] for row in collect_rows(profile_df)}
    assert counts["treatment_id"] == (ROWS, 0, 0, ROWS - 1) and counts["cost"] == (
        ROWS,
        0,
        1,
        1,
    )


def test_upsert_shuffles_only_ids_with_multiple_versions(spark, as_if_large, tmp_path):
    store = CorrectedTreatments(spark, str(tmp_path))
    bytes_before = shuffled_bytes(spark)
    store.upsert(raw_treatments(spark))
    store.upsert(
        raw_treatments(spark, ROWS - 1).withColumn("row_seq", col("row_seq") + 1)
    )
    assert shuffled_bytes(spark) - bytes_before < TABLE_BYTES
    rows = collect_rows(store.read(), "treatment_id", "row_seq", "version_count")
    assert len(rows) == 2 * ROWS - 3
    assert sorted(row for row in rows if row[2] > 1) == [(4, 5, 2), (ROWS - 1, ROWS, 2)]
