"""Profile the raw feeds for missing values, unparseable values and rows that cleaning rejects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clinicstar.functions.parsing import ISO_LAYOUT, is_text, present_text, to_date
from clinicstar.operators.frames import (
    block_predicate_pushdown,
    count_null_cells,
    union_with_label,
    sum_or_zero,
)
from clinicstar.plans.cleaning import (
    field_values,
    missing_columns,
    parse,
    rejection_reason,
)
from clinicstar.schema import FEEDS, Field, FieldType, Table
from clinicstar.sources.tables import Tables

BIRTH_DATE_LAYOUTS = (ISO_LAYOUT, "DD/MM/YYYY", "MM/DD/YYYY", "DD.MM.YYYY")


def run_report_per_feed(
    raw: Tables, report_fn: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Run a report on each given feed and union the results, labelled by ``table_name``."""
    return union_with_label(
        {
            feed.name: report_fn(raw[feed.name], feed)
            for feed in FEEDS
            if feed.name in raw
        }
    )


def input_profile(raw: Tables) -> DataFrame:
    """Report each feed's row count, missing columns, missing values and exact duplicate rows.

    Raw strings are compared exactly, except that all missing values are treated as equal. A feed
    with missing columns is profiled on the columns it has.
    """

    def profile_feed(df: DataFrame, feed: Table) -> DataFrame:
        missing_cols = missing_columns(df, feed)
        present_cols = [name for name in feed.columns if name not in missing_cols]
        normalised_df = df.withColumns(
            {name: present_text(name) for name in present_cols}
        )
        distinct_df = normalised_df.groupBy(present_cols).count().filter("count > 0")
        occurrences = col("count")
        return distinct_df.agg(
            sum_or_zero(occurrences).alias("row_count"),
            lit(",".join(missing_cols)).alias("missing_columns"),
            sum_or_zero(occurrences * count_null_cells(present_cols)).alias(
                "missing_values"
            ),
            sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        )

    return run_report_per_feed(raw, profile_feed)


def column_profile(raw: Tables) -> DataFrame:
    """Count the missing, unparseable and distinct values in each field of each feed.

    Text fields are compared raw and all others by parsed value, so ``12`` and ``12.0`` are one id.
    """

    def profile_field(df: DataFrame, feed: Table, field: Field) -> DataFrame:
        text = present_text(field.name)
        value = text if is_text(field.form) else field_values(feed)[field.name]
        counts = df.groupBy(
            value.alias("value"), isnull(text).alias("is_missing")
        ).count()
        occurrences = col("count")
        is_missing = col("is_missing")
        return counts.agg(
            sum_or_zero(occurrences).alias("row_count"),
            sum_or_zero(when(is_missing, occurrences)).alias("missing_count"),
            sum_or_zero(when(~is_missing & isnull("value"), occurrences)).alias(
                "unreadable_count"
            ),
            count("value").alias("distinct_count"),
        )

    # Scan each field separately, so a task holds the values of only one column.
    def profile_feed(df: DataFrame, feed: Table) -> DataFrame:
        return union_with_label(
            {f.name: profile_field(df, feed, f) for f in feed.fields}, "column_name"
        )

    return run_report_per_feed(raw, profile_feed)


def invalid_records(raw: Tables) -> DataFrame:
    """Count the rows that cleaning rejects, by feed and by the first validation rule they fail."""

    def count_by_reason(df: DataFrame, feed: Table) -> DataFrame:
        reasons = block_predicate_pushdown(
            parse(df, feed).select(rejection_reason(feed).alias("reason"))
        )
        return reasons.dropna().groupBy("reason").agg(count("*").alias("row_count"))

    return run_report_per_feed(raw, count_by_reason)


def invalid_dates(raw: Tables, *lineage_cols: str) -> DataFrame:
    """Return one row per date or time value that parses to null, labelled missing or unreadable.

    The source row is identified by ``row_seq`` and any ``lineage_cols`` from the raw feeds.
    """

    def get_date_cols(feed: Table) -> list[str]:
        return [
            field.name
            for field in feed.fields
            if field.form in (FieldType.DATE, FieldType.TIME)
        ]

    def describe_if_invalid(name: str, value: Column) -> Column:
        cell = struct(lit(name).alias("column_name"), col(name).alias("raw_value"))
        return when(value.isNull(), cell)

    def find_invalid_cells(df: DataFrame, feed: Table) -> DataFrame:
        cells = [
            describe_if_invalid(name, field_values(feed)[name])
            for name in get_date_cols(feed)
        ]
        exploded_df = df.select("row_seq", *lineage_cols, inline(array(cells)))
        return exploded_df.dropna(subset="column_name")

    feeds_with_dates = {
        feed.name: raw[feed.name]
        for feed in FEEDS
        if feed.name in raw and get_date_cols(feed)
    }
    is_missing = present_text("raw_value").isNull()
    problem = when(is_missing, "missing").otherwise("unreadable")
    return run_report_per_feed(feeds_with_dates, find_invalid_cells).withColumn(
        "problem", problem
    )


def recover_dates(
    df: DataFrame, column: str, formats: Sequence[str] = BIRTH_DATE_LAYOUTS
) -> DataFrame:
    """Parse a string column as a date, using the first of ``formats`` that matches.

    Adds the matching format as ``layout``, and ``is_ambiguous`` for values that two formats parse
    as different dates.
    """
    candidates = {
        f"_as_{i}": to_date(col(column), fmt) for i, fmt in enumerate(formats)
    }
    matches = [
        when(isnotnull(name), fmt)
        for name, fmt in zip(candidates, formats, strict=True)
    ]
    dates = array(*candidates)
    output_cols = {
        column: coalesce(*candidates),
        "layout": coalesce(*matches),
        "is_ambiguous": ~array_min(dates).eqNullSafe(array_max(dates)),
    }
    return df.withColumns(candidates).withColumns(output_cols).drop(*candidates)
