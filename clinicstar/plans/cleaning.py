"""Clean one feed: parse its fields, drop invalid rows and deduplicate by id, keeping the first.

A raw feed has its declared fields as strings and ``row_seq``, which gives the source order. Any
other columns pass through. Validation runs before deduplication, so an invalid row never
displaces a valid one.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from clinicstar.functions.clock import minutes_between, format_month
from clinicstar.functions.parsing import parse_as
from clinicstar.functions.text import gender_code, title_case
from clinicstar.operators.dedup import keep_first
from clinicstar.operators.frames import block_predicate_pushdown
from clinicstar.schema import APPOINTMENTS, FEEDS, PATIENTS, TREATMENTS, Table
from clinicstar.sources.tables import Tables

# Rejection reasons for rows that parse but fail a range check, in order of precedence.
_RANGE_VIOLATIONS = {
    APPOINTMENTS: {"non_positive_duration": "end_time <= start_time"},
    TREATMENTS: {
        "non_positive_duration": "duration_minutes <= 0",
        "negative_cost": "cost < 0",
    },
}


class MissingColumnsError(ValueError):
    """Raised when feeds are missing required columns; ``lacking`` lists them by feed."""

    def __init__(self, missing: dict[str, list[str]]):
        self.lacking = missing
        messages = (
            f"{feed} lacks {', '.join(columns)}" for feed, columns in missing.items()
        )
        super().__init__("; ".join(messages))


def missing_columns(raw_df: DataFrame, feed: Table) -> list[str]:
    """Return the declared columns missing from a raw feed, sorted. Matching is case-sensitive."""
    present_cols = raw_df.columns
    return sorted(name for name in feed.columns if name not in present_cols)


def require_columns(feeds: Tables) -> None:
    """Raise ``MissingColumnsError`` unless every given feed has all its declared columns."""
    missing_by_feed = {
        f.name: missing_columns(feeds[f.name], f) for f in FEEDS if f.name in feeds
    }
    if missing := {
        name: columns for name, columns in missing_by_feed.items() if columns
    }:
        raise MissingColumnsError(missing)


@cache
def field_values(feed: Table) -> dict[str, Column]:
    """Map each field name to the expression that parses its raw string."""
    return {field.name: parse_as(col(field.name), field.form) for field in feed.fields}


def parse(raw_df: DataFrame, feed: Table) -> DataFrame:
    """Parse each field to its declared type; missing and unparseable values become null."""
    require_columns({feed.name: raw_df})
    return raw_df.withColumns(field_values(feed))


@cache
def rejection_reason(feed: Table) -> Column:
    """Return the first validation rule that a parsed row fails, or null if the row is valid."""
    rules = {f"bad_{f.name}": f"{f.name} IS NULL" for f in feed.fields if f.required}
    rules |= _RANGE_VIOLATIONS.get(feed, {})
    return coalesce(
        *(when(expr(condition), reason) for reason, condition in rules.items())
    )


def valid_rows(raw_df: DataFrame, feed: Table) -> DataFrame:
    """Return the parsed rows that pass validation, including duplicates. Supports streaming."""
    return block_predicate_pushdown(parse(raw_df, feed)).filter(
        isnull(rejection_reason(feed))
    )


def deduplicate_valid_rows(raw_df: DataFrame, feed: Table) -> DataFrame:
    """Return the valid row with the lowest ``row_seq`` for each id."""
    return keep_first(valid_rows(raw_df, feed), [feed.key], "row_seq")


def with_validity(parsed_df: DataFrame, feed: Table) -> DataFrame:
    """Add ``is_valid``, which is true if a parsed row passes every validation rule."""
    return parsed_df.withColumn("is_valid", isnull(rejection_reason(feed)))


def parse_and_deduplicate(raw_df: DataFrame, feed: Table) -> DataFrame:
    """Return the first valid row for each id and all invalid rows, with an ``is_valid`` flag."""
    return deduplicate_parsed(parse(raw_df, feed), feed)


def deduplicate_parsed(parsed_df: DataFrame, feed: Table) -> DataFrame:
    """Like ``parse_and_deduplicate``, for rows that are already parsed."""
    # Give each invalid row a unique deduplication key, so it is kept and displaces no other row.
    invalid_row_key = when(~col("is_valid"), col("row_seq"))
    flagged_df = with_validity(parsed_df, feed).withColumn("_alone", invalid_row_key)
    return keep_first(flagged_df, [feed.key, "_alone"], "row_seq").drop("_alone")


@cache
def _standardised_columns(feed: Table) -> dict[str, Column]:
    if feed == PATIENTS:
        name = col("patient_name")
        gender = col("gender")
        return {"patient_name": title_case(name), "gender": gender_code(gender)}
    if feed == APPOINTMENTS:
        start = col("start_time")
        end = col("end_time")
        return {
            "visit_duration_minutes": minutes_between(start, end),
            "appointment_month": format_month(start),
        }
    return {}


def standardise(parsed_df: DataFrame, feed: Table) -> DataFrame:
    """Standardise patient names and genders, and derive appointment duration and month.

    None of this affects which rows are kept, so it runs last, where Spark can prune any columns a
    query does not use.
    """
    return parsed_df.withColumns(_standardised_columns(feed))


def clean(raw_df: DataFrame, feed: Table) -> DataFrame:
    """Return the cleaned feed, with one valid, standardised row per id."""
    return standardise(deduplicate_valid_rows(raw_df, feed), feed)
