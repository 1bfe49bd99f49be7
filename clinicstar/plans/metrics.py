"""Run metrics: row counts by disposition and summary statistics for the star schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, zeroifnull

from clinicstar.concurrency import run_concurrently
from clinicstar.operators.frames import union_with_label, union_all
from clinicstar.operators.percentiles import Percentile, exact_percentile
from clinicstar.plans.linking import CleanFeeds, Disposition
from clinicstar.plans.star import Star, dim_doctor
from clinicstar.schema import APPOINTMENTS, FEEDS, RUN_COUNTERS, TREATMENTS, Table

BUSINESS_METRICS = (
    "average_treatment_cost",
    "median_visit_duration",
    "std_treatment_duration",
    "high_cost_threshold",
)


def business_metrics(star: Star) -> DataFrame:
    """Return one row of exact cost and duration metrics. A metric with no input rows is 0."""

    def lit_or_zero(percentile: Percentile | None) -> Column:
        return lit(0.0 if percentile is None else percentile.value)

    visits = star.feeds.visits
    compute_median = partial(exact_percentile, visits, "visit_duration_minutes", 50)
    tasks = [compute_median, lambda: star.cost_threshold]
    median, threshold = run_concurrently(visits.sparkSession, tasks)
    return star.feeds.star_treatments.agg(
        zeroifnull(avg("cost")).cast("double").alias("average_treatment_cost"),
        lit_or_zero(median).alias("median_visit_duration"),
        zeroifnull(stddev_pop("duration_minutes")).alias("std_treatment_duration"),
        lit_or_zero(threshold).alias("high_cost_threshold"),
    )


def run_counters(feeds: CleanFeeds, raw_row_count: int | None = None) -> DataFrame:
    """Return one row of counters that account for every raw row.

    The counts come from the tables rather than from accumulators, which would double-count rows
    when a task is retried. The raw feeds are counted unless ``raw_row_count`` is given.
    """
    feeds_to_count = FEEDS if raw_row_count is None else ()
    extracted_count = (
        count("is_raw") if feeds_to_count else lit(raw_row_count).cast("bigint")
    )
    tagged_df = union_all(
        [
            union_with_label(
                {feed.name: feeds.accounted(feed).select("fate") for feed in FEEDS}
            ),
            dim_doctor(feeds.visits).selectExpr("true AS is_doctor"),
            *(
                feeds.raw[feed.name].selectExpr("true AS is_raw")
                for feed in feeds_to_count
            ),
        ]
    )

    def count_rows(disposition: Disposition, *selected_feeds: Table) -> Column:
        in_feeds = col("table_name").isin(
            [feed.name for feed in selected_feeds or FEEDS]
        )
        return count_if((col("fate") == disposition.value) & in_feeds)

    counters = {
        "rows_extracted": extracted_count,
        "rows_transformed": count("fate") - count_rows(Disposition.INVALID),
        "rows_loaded": count_rows(Disposition.LOADED) + count("is_doctor"),
        "invalid_records": count_rows(Disposition.INVALID),
        "duplicates_removed": extracted_count - count("fate"),
        "orphan_appointments": count_rows(Disposition.ORPHAN, APPOINTMENTS),
        "orphan_treatments": count_rows(Disposition.ORPHAN, TREATMENTS),
        "cascaded_treatments": count_rows(Disposition.CASCADED),
    }
    return tagged_df.agg(*(counters[name].alias(name) for name in RUN_COUNTERS))
