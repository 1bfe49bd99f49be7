"""Row-level lineage: trace raw rows and their billed costs to their final disposition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_divide,
    when,
)

from clinicstar.functions.clock import MICROS_PER_HOUR, micros_between, format_month
from clinicstar.operators.frames import sum_or_zero, union_all
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.plans.cleaning import (
    field_values,
    parse,
    rejection_reason,
    standardise,
    valid_rows,
)
from clinicstar.plans.linking import CleanFeeds, Disposition
from clinicstar.plans.profiling import run_report_per_feed
from clinicstar.schema import APPOINTMENTS, PATIENTS, TREATMENTS, Table
from clinicstar.sources.csv_files import CsvFiles
from clinicstar.sources.lines import FILE_KEYS
from clinicstar.sources.scratch import stage, stage_all
from clinicstar.sources.tables import Tables

# Days after month end at which completeness is measured.
GRACE_DAYS = (0, 1, 7, 14, 30)


def summarise_duplicate_ids(raw: Tables) -> DataFrame:
    """Report the kept row and the removed and conflicting counts for ids with several valid rows.

    Identical rows are aggregated first, which avoids joining the kept row back to its duplicates.
    """

    def summarise_feed(df: DataFrame, feed: Table) -> DataFrame:
        variants = (
            standardise(valid_rows(df, feed), feed)
            .groupBy(feed.columns)
            .agg(F.min("row_seq").alias("first_seq"), count("*").alias("copies"))
        )
        per_id = variants.groupBy(col(feed.key).alias("business_id")).agg(
            F.min("first_seq").alias("kept_row_seq"),
            (F.sum("copies") - 1).alias("removed_count"),
            (F.sum("copies") - min_by("copies", "first_seq")).alias(
                "conflicting_count"
            ),
        )
        return per_id.filter("removed_count > 0")

    return run_report_per_feed(raw, summarise_feed)


def row_dispositions(feeds: CleanFeeds, *lineage_cols: str) -> DataFrame:
    """Return one row per raw row, with its disposition (``fate``) and any ``lineage_cols``.

    Invalid rows also get a ``reason``, duplicates get the ``kept_row_seq`` of the surviving row,
    and all rows that are not loaded get their ``raw_fields``.
    """
    cleaned = {
        TREATMENTS: feeds.treatments,
        APPOINTMENTS: feeds.appointments,
        PATIENTS: feeds.patients,
    }

    def assign_dispositions(df: DataFrame, feed: Table) -> DataFrame:
        parsed_df = parse(df.withColumn("texts", array(feed.columns)), feed).select(
            "row_seq",
            feed.key,
            rejection_reason(feed).alias("reason"),
            "texts",
            *lineage_cols,
        )
        deduped_df = cleaned[feed].select(
            feed.key, col("row_seq").alias("kept_row_seq"), "fate"
        )
        hot_keys = find_hot_groups(df, [field_values(feed)[feed.key]])
        is_duplicate = expr("reason IS NULL AND row_seq != kept_row_seq")
        disposition = (
            when(isnotnull("reason"), Disposition.INVALID.value)
            .when(is_duplicate, Disposition.DUPLICATE.value)
            .otherwise(col("fate"))
        )
        raw_fields = map_from_arrays(lit(feed.columns), "texts")
        return lookup(
            parsed_df, deduped_df, [feed.key], "left", hot_keys, deal_by="row_seq"
        ).select(
            "row_seq",
            col(feed.key).alias("business_id"),
            disposition.alias("fate"),
            when(is_duplicate, col("kept_row_seq")).alias("kept_row_seq"),
            "reason",
            when(disposition != Disposition.LOADED.value, raw_fields).alias(
                "raw_fields"
            ),
            *lineage_cols,
        )

    return run_report_per_feed(feeds.raw, assign_dispositions)


def filter_excluded_rows(dispositions: DataFrame) -> DataFrame:
    """Return the rows that are not loaded into the star schema."""
    return dispositions.filter(col("fate") != Disposition.LOADED.value)


def file_scorecard(files: CsvFiles) -> DataFrame:
    """Report record counts by disposition, and the share loaded, for each source file."""
    feeds = CleanFeeds(stage_all(files.feeds("file_name")), staged=[APPOINTMENTS])
    lineage_df = row_dispositions(feeds, "file_name")
    dispositions = lineage_df.selectExpr("table_name AS feed", "file_name", "fate")
    counts = (
        union_all([files.headers.select(FILE_KEYS), dispositions])
        .groupBy(FILE_KEYS)
        .agg(
            count("fate").alias("record_count"),
            *(
                count_if(col("fate") == d.value).alias(f"{d}_count")
                for d in Disposition
            ),
        )
    )
    return counts.withColumn("loaded_share", try_divide("loaded_count", "record_count"))


def cost_reconciliation(raw: Tables) -> DataFrame:
    """Break down the billed cost for each arrival month by row disposition.

    The cost of duplicates is the total billed minus the cost of all other rows. The sums are exact,
    so the difference is too, and the raw rows need no join.
    """
    month = format_month(col("received_at")).alias("arrival_month")
    billed_totals = (
        parse(raw[TREATMENTS.name], TREATMENTS)
        .groupBy(month)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("cost")).alias("unpriced_rows"),
            F.sum("cost").alias("cost"),
        )
        .withColumns(
            {"billed_cost": col("cost"), "fate": lit(Disposition.DUPLICATE.value)}
        )
    )
    classified_df = CleanFeeds(raw, staged=(), extra=["received_at"]).accounted(
        TREATMENTS
    )
    deduped_totals = classified_df.groupBy(month, "fate").agg(
        F.sum("cost").alias("cost")
    )
    # Double entry: add each cost to its own disposition and subtract it from the duplicate total.
    transfer = create_map(
        "fate", "cost", lit(Disposition.DUPLICATE.value), -col("cost")
    )
    transfers = deduped_totals.select(
        "arrival_month", explode(transfer).alias("fate", "cost")
    )
    entries = union_all([billed_totals, transfers])
    return entries.groupBy("arrival_month").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("row_count", "unpriced_rows", "billed_cost")
        ),
        *(
            sum_or_zero(when(col("fate") == d.value, col("cost"))).alias(f"{d}_cost")
            for d in Disposition
        ),
    )


def find_early_arriving_rows(raw: Tables) -> DataFrame:
    """Return the cleaned rows that arrived before a row they depend on, with their wait time.

    ``released_at`` is null for unresolved orphans, whose parent never arrived.
    """
    feeds = CleanFeeds(raw, staged=(), extra=["received_at"])
    patients = feeds.patients.selectExpr("patient_id", "received_at AS released_at")
    joined_df = feeds.join_parents(APPOINTMENTS, patients, "left")
    appointments = stage(
        joined_df.select("appointment_id", "received_at", "released_at")
    )
    visits = appointments.filter(isnotnull("released_at")).select(
        "appointment_id", greatest("received_at", "released_at").alias("released_at")
    )
    treatments = feeds.join_parents(TREATMENTS, visits, "left")

    def select_early_arrivals(df: DataFrame, feed: Table) -> DataFrame:
        wait_hours = (
            micros_between(col("received_at"), col("released_at")) / MICROS_PER_HOUR
        )
        return df.filter("released_at IS NULL OR released_at > received_at").select(
            col(feed.key).alias("business_id"),
            "received_at",
            "released_at",
            wait_hours.alias("wait_hours"),
        )

    return run_report_per_feed(
        {APPOINTMENTS.name: appointments, TREATMENTS.name: treatments},
        select_early_arrivals,
    )


def month_completeness(
    raw: Tables, grace_days: Sequence[int] = GRACE_DAYS
) -> DataFrame:
    """Count each month's visits that were known a given number of days after month end.

    A visit is known once both its own row and its patient's have arrived. This shows how long to
    wait for late data before reporting on a month, and the lookback a restatement needs.
    """
    feeds = CleanFeeds(raw, staged=(), extra=["received_at"])
    patients = feeds.patients.selectExpr("patient_id", "received_at AS registered_at")
    start = col("start_time")
    known_at = greatest("received_at", "registered_at")
    days_late = datediff(known_at.cast("date"), last_day(start.cast("date")))
    grace_counts = [
        struct(
            lit(days).cast("bigint").alias("grace_days"),
            count_if(days_late <= days).alias("known_visits"),
        )
        for days in grace_days
    ]
    per_month = (
        feeds.join_parents(APPOINTMENTS, patients)
        .groupBy(format_month(start).alias("appointment_month"))
        .agg(array(grace_counts).alias("tallies"), count("*").alias("all_visits"))
    )
    exploded_df = per_month.select("appointment_month", inline("tallies"), "all_visits")
    return exploded_df.withColumn("completeness", expr("known_visits / all_visits"))
