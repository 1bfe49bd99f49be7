"""Query plan properties that determine whether jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from clinicstar.jobs.incremental import IncrementalStar
from clinicstar.operators.ranges import within_ranges_of
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.sizing import Limit, is_small
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.queries.catalog import QUERIES
from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS
from clinicstar.sources.changelog import ChangeLog
from clinicstar.sources.csv_files import CsvFiles
from clinicstar.sources.lines import read_lines
from clinicstar.sources.scratch import stage
from tests.support import LARGE_INPUT_SETTINGS, collect_rows, settings

ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key and small-input optimisations off."""
    conf = {
        Limit.SMALL_INPUT_BYTES.setting: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        yield spark.range(ROWS).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df: DataFrame, computed_col: str) -> float:
    tasks = df.withColumn("task", spark_partition_id()).groupBy("task")
    return (
        max(
            size
            for _, size, _ in tasks.agg(F.count("*"), F.max(computed_col)).collect()
        )
        / ROWS
    )


def broadcasts_only_hot_keys(plan: str) -> bool:
    inputs = re.findall("BroadcastExchange.*\n(.*)", plan)
    return "SortMergeJoin" in plan and all(
        "LocalTableScan [_slot" in node for node in inputs
    )


def test_detects_only_the_hot_key(skewed):
    assert len(find_hot_groups(skewed, ["key"]).pieces) == 1
    assert not find_hot_groups(skewed, ["id"])


def test_is_small_uses_source_size_not_result_size(spark):
    assert is_small(spark.range(1000).join(spark.range(1000), "id"))
    assert not is_small(spark.range(10**7).filter("id < 5").limit(1))
    assert not is_small(spark.createDataFrame([], "id int"))


def test_detects_hot_key_in_large_input_with_default_settings(spark):
    df = spark.range(3 * 10**6).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    assert len(find_hot_groups(df, ["key"]).pieces) == 1


def test_lookup_spreads_hot_key_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key"), "count") > 1 / 3
    assert largest_task_share(lookup(skewed, counts_df, ["key"]), "count") < 0.1


def test_salt_bucket_count_is_proportional_to_key_frequency(spark, skewed):
    df = skewed.withColumn(
        "key", F.expr("CASE WHEN id < 2e5 THEN 0 WHEN id < 22e4 THEN 1 END")
    )
    with settings(spark, {Limit.HOT_GROUP_ROWS.setting: "5000"}):
        buckets = sorted(find_hot_groups(df, ["key"]).pieces.values())
    assert [count / buckets[-1] for count in buckets] == pytest.approx(
        [0.1, 0.4, 1], rel=0.25
    )


def test_lookup_spreads_every_key_when_many_are_hot(spark, skewed):
    df = skewed.withColumn("key", F.expr("id % 1500"))
    with settings(spark, {Limit.HOT_GROUP_ROWS.setting: "100"}):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        staged_df = stage(joined_df.withColumn("task", spark_partition_id()))
    stats = collect_rows(
        staged_df.groupBy("key").agg(count_distinct("task"), F.count("*"))
    )
    assert len(stats) == 1500 and all(
        num_tasks > 1 and size == 200 for _, num_tasks, size in stats
    )


def test_lookup_table_is_broadcast_or_replicated_but_not_both(spark, skewed, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        small_plan, large_plan = (
            plan_of(lookup(skewed, spark.range(size).toDF("key"), ["key"]))
            for size in (50, 500)
        )
    assert "BroadcastHashJoin" in small_plan and "Generate" not in small_plan
    assert "Generate" in large_plan and broadcasts_only_hot_keys(large_plan)


def test_running_total_spreads_hot_key_across_partitions(skewed):
    counts_df = running(skewed, ["key"], ["id"], {"earlier": Earlier.count()})
    assert largest_task_share(counts_df, "earlier") < 0.1


def test_cleaning_partially_deduplicates_before_its_only_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["clean_treatments"](spark, small_dir))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert len([node for node in plan.splitlines() if "RLIKE" in node]) == 1
    assert "RLIKE" not in after_shuffle


def test_orphan_check_reads_one_column_without_a_join(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["dq_orphan_treatments"](spark, small_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<appointment_id:string>"
    }
    assert "Join" not in plan


@pytest.mark.parametrize(("most_rows", "is_shuffled"), [("1000", False), ("1", True)])
def test_csv_lines_are_shuffled_only_when_file_metadata_exceeds_broadcast_limit(
    spark, tmp_path, plan_of, most_rows, is_shuffled
):
    (tmp_path / "a.csv").write_text("patient_id\n" + "7\n" * 100)
    with settings(
        spark, LARGE_INPUT_SETTINGS | {Limit.BROADCAST_ROWS.setting: most_rows}
    ):
        patients_df = CsvFiles(read_lines(spark, {"patients": str(tmp_path)})).feeds()[
            "patients"
        ]
        plan_above_scan, _ = plan_of(patients_df).split("FileScan", 1)
        assert ("Exchange" in plan_above_scan) == is_shuffled
        assert sorted(collect_rows(patients_df)) == [
            (row_seq, "7") for row_seq in range(1, 101)
        ]


def test_records_are_numbered_across_splits_without_shuffling_text(
    spark, tmp_path, plan_of
):
    lines = [str(n) if n % 7 else ("", "too,long")[n % 2] for n in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(["patient_id", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, {"patients": str(tmp_path)})
        records_df = CsvFiles(lines_df).records()
    assert "hashpartitioning" not in plan_of(records_df)
    for result_df in (records_df, CsvFiles(lines_df.repartition(3)).records()):
        actual = sorted(collect_rows(result_df, "record_no", "patient_id"))
        assert actual == list(enumerate(filter(str.isdigit, lines), 1))


def make_sequential_visits(spark, start_id: int, count: int) -> dict[str, DataFrame]:
    """Build synthetic feeds of hourly visits: one treatment per visit, ten visits per patient."""
    start = "timestamp_ntz'2000-01-01' + make_dt_interval(0, int(id))"
    exprs_by_feed = {
        PATIENTS: ["id div 10", "md5(string(id))", "'1980-01-01'", "'f'"],
        APPOINTMENTS: [
            "id",
            "id div 10",
            "id % 7",
            start,
            f"{start} + INTERVAL 30 MINUTES",
        ],
        TREATMENTS: ["id", "id", "'Scan'", "10", "id % 50"],
    }
    return {
        feed.name: spark.range(start_id, start_id + count).selectExpr(
            "id AS row_seq",
            *(
                f"string({expr}) AS {name}"
                for name, expr in zip(feed.columns, exprs, strict=True)
            ),
            f"{start} AS received_at",
        )
        for feed, exprs in exprs_by_feed.items()
    }


def test_small_merge_reads_similar_bytes_when_history_grows_tenfold(spark, tmp_path):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure_merge_bytes_read(history_size: int) -> int:
        star = IncrementalStar(spark, f"{tmp_path}/{history_size}")
        star.merge(make_sequential_visits(spark, 0, history_size))
        bytes_before = get_bytes_read()
        with settings(spark, {Limit.SMALL_INPUT_BYTES.setting: "50000"}):
            star.merge(make_sequential_visits(spark, history_size - 25, 100))
        bytes_read = get_bytes_read() - bytes_before
        assert star.read()["fact_treatment"].count() == history_size + 75
        return bytes_read

    # Disable vectored reads because Hadoop's statistics do not count them.
    conf = {
        "spark.sql.shuffle.partitions": "1",
        "parquet.hadoop.vectored.io.enabled": "false",
    }
    with settings(spark, conf):
        assert measure_merge_bytes_read(200_000) < 1.5 * measure_merge_bytes_read(
            20_000
        )


def test_range_filter_covers_all_values_and_excludes_large_gaps(spark):
    ids_df = (
        spark.range(0, 600, 2)
        .union(spark.range(5000, 5003))
        .union(spark.range(9999, 10_000))
    )
    filtered_df = spark.range(10_000).filter(within_ranges_of(ids_df, "id"))
    assert ids_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 610


def test_small_lookup_does_not_shuffle_stored_table(spark, skewed, tmp_path, plan_of):
    changelog = ChangeLog(spark, str(tmp_path), "id bigint, key bigint", ["id"])
    changelog.overwrite_keys(0, skewed)
    keys_df = spark.range(2).toDF("key")
    assert "SortMergeJoin" not in plan_of(changelog.matching(keys_df))
    assert changelog.matching(keys_df).count() == ROWS / 3 + 1
    with settings(spark, {Limit.BROADCAST_ROWS.setting: "1"}):
        assert broadcasts_only_hot_keys(plan_of(changelog.matching(keys_df)))


@pytest.mark.parametrize(
    "name",
    [
        "total_cost_per_patient",
        "overlap_any_earlier",
        "top_cost_patients",
        "care_episodes",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
