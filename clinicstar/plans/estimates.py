"""Sketch-based reports, for when exact percentiles and distinct counts are too expensive.

Each report scans its input once and shuffles only fixed-size sketches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
)

from clinicstar.operators.frames import union_with_label
from clinicstar.plans.cleaning import field_values
from clinicstar.plans.profiling import run_report_per_feed
from clinicstar.schema import APPOINTMENTS, TREATMENTS, FieldType, Table
from clinicstar.sources.tables import Tables

ALL_PERIODS = "all"

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The count error is at most 3.5 * row count / _MAX_TRACKED_KEYS.
_MAX_TRACKED_KEYS = 10_000


def monthly_percentiles(
    visits: DataFrame,
    treatments: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of treatment cost and visit duration, by month and overall."""

    def estimate_percentiles(df: DataFrame, measure: str) -> DataFrame:
        quantiles = [percentile / 100 for percentile in percentiles]
        value = col(measure).cast("double")
        per_period = df.rollup("appointment_month").agg(
            count("*").alias("value_count"),
            percentile_approx(value, quantiles, _RANK_ACCURACY).alias("estimate"),
            lit(list(percentiles)).cast("array<bigint>").alias("pct"),
        )
        return per_period.select(
            coalesce("appointment_month", lit(ALL_PERIODS)).alias("period_label"),
            "value_count",
            inline(arrays_zip("pct", "estimate")),
        ).select("period_label", "pct", "value_count", "estimate")

    sources = {"cost": treatments, "visit_duration_minutes": visits}
    return union_with_label(
        {name: estimate_percentiles(df, name) for name, df in sources.items()},
        "measure_name",
    )


def distinct_patients(treatments: DataFrame) -> DataFrame:
    """Estimate distinct patients per treatment type, by month, by year and overall.

    Yearly and overall estimates merge the monthly sketches, so the rows are sketched only once.
    """
    month = col("appointment_month")
    monthly_sketches = treatments.groupBy("treatment_type", month).agg(
        count("*").alias("given"),
        hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods = explode(array(month, substring(month, 1, 4), lit(ALL_PERIODS)))
    return (
        monthly_sketches.withColumn("period_label", periods)
        .groupBy("treatment_type", "period_label")
        .agg(
            F.sum("given").alias("treatment_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )


def find_heavy_hitters(raw: Tables, min_share: float = 0.01) -> DataFrame:
    """Find ids that make up at least ``min_share`` of a patient, doctor or visit foreign key.

    The threshold is 95% of ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.95 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_KEYS, 70 * top_k)

    def find_frequent_keys(df: DataFrame, feed: Table) -> DataFrame:
        foreign_keys = [
            field.name for field in feed.fields[1:] if field.form is FieldType.ID
        ]
        ids = df.select([field_values(feed)[name].alias(name) for name in foreign_keys])
        sketches = [
            struct(
                lit(name).alias("column_name"),
                count(name).alias("id_count"),
                expr(
                    f"approx_top_k({name}, {top_k}, {max_tracked})"
                    f" FILTER (WHERE {name} IS NOT NULL)"
                ).alias("leaders"),
            )
            for name in foreign_keys
        ]
        return (
            ids.agg(array(sketches).alias("fields"))
            .select(inline("fields"))
            .select("column_name", "id_count", inline("leaders"))
            .filter(col("count") >= threshold * col("id_count"))
            .selectExpr(
                "column_name",
                "item AS key_value",
                "id_count",
                "count AS count_estimate",
            )
        )

    return run_report_per_feed(
        {feed.name: raw[feed.name] for feed in (APPOINTMENTS, TREATMENTS)},
        find_frequent_keys,
    )
