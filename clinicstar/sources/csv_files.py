"""Parse numbered text lines as CSV files, each with its own header."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clinicstar.concurrency import locked_cached_property, run_concurrently
from clinicstar.functions.csv import (
    can_continue_field,
    has_unclosed_quote,
    is_blank,
    split_fields,
    unquote,
)
from clinicstar.functions.parsing import present_text
from clinicstar.functions.text import join_sorted_distinct
from clinicstar.operators.frames import block_predicate_pushdown
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.sizing import fits_broadcast
from clinicstar.operators.skew import HotGroups, find_hot_groups, lookup
from clinicstar.schema import FEEDS, Table
from clinicstar.sources.lines import FILE_KEYS, number_rows, with_scan_ids
from clinicstar.sources.scratch import stage


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge multiline records whose quoted fields contain line breaks, as RFC 4180 allows.

    An opening quote is recognised only at the start of a field. If the field is never properly
    closed, its lines stay separate, so a stray quote cannot corrupt other records. This requires a
    shuffle, so it is opt-in for jobs.
    """
    annotated_df = stage(_with_record_start(lines_df))
    record_keys = [*FILE_KEYS, "start"]
    is_unterminated = bool_and("ends_open").alias("is_broken")
    unterminated_df = stage(
        annotated_df.groupBy(record_keys).agg(is_unterminated).filter("is_broken")
    )
    flagged_df = lookup(
        annotated_df, unterminated_df, record_keys, "left", deal_by="line_no"
    )
    record_start = when(col("is_broken"), col("line_no")).otherwise(col("start"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records_df = flagged_df.groupBy(*FILE_KEYS, record_start).agg(
        array_join(sorted_lines, "\n")
    )
    return stage(records_df.toDF(*FILE_KEYS, "line_no", "line_text"))


def _with_record_start(lines_df: DataFrame) -> DataFrame:
    """Add each line's record ``start`` and an ``ends_open`` flag for an unclosed quoted field.

    Each line preserves, toggles or unconditionally resets the in-quotes state. The state before a
    line can therefore be derived from the last reset and the number of toggles since.
    """
    prefix_scan = partial(
        running,
        keys=FILE_KEYS,
        order=["line_no"],
        hot=find_hot_groups(lines_df, FILE_KEYS),
    )
    text, open_from_outside, open_from_inside = map(
        col, ("line_text", "from_outside", "from_inside")
    )
    continuation_text = when(
        can_continue_field(text), concat(lit('"'), text)
    ).otherwise(text)
    end_states = {
        "from_outside": has_unclosed_quote(text),
        "from_inside": has_unclosed_quote(continuation_text),
    }
    toggle_count = Earlier.total((open_from_outside & ~open_from_inside).cast("int"))
    reset_state = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + col("flips"),
    )
    with_toggles_df = prefix_scan(
        lines_df.withColumns(end_states), columns={"flips": toggle_count}
    )
    with_resets_df = prefix_scan(
        with_toggles_df, columns={"last_set": Earlier.nearest(reset_state)}
    )
    is_continuation = expr(
        "(zeroifnull(last_set) + flips) % 2 = 1"
    ) & can_continue_field(text)
    new_record_start = when(~is_continuation, col("line_no"))
    return prefix_scan(
        with_resets_df, columns={"last_start": Earlier.highest(new_record_start)}
    ).select(
        *lines_df.columns,
        coalesce(new_record_start, "last_start").alias("start"),
        when(is_continuation, open_from_inside)
        .otherwise(open_from_outside)
        .alias("ends_open"),
    )


def _all_columns(tables: Sequence[Table]) -> list[str]:
    return list(dict.fromkeys(name for table in tables for name in table.columns))


def _filter_by_tables(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return df.filter(col("feed").isin([table.name for table in tables]))


@cache
def _declared_columns(tables: tuple[Table, ...]) -> Column:
    """Return an array of the column names declared for each row's feed."""
    feed = col("feed")
    return coalesce(*(when(feed == table.name, lit(table.columns)) for table in tables))


def _header_index_sql(name: str) -> str:
    """Build SQL for a column's zero-based header index, or -1 if it is missing or undeclared."""
    return f"if(array_contains(_declared, '{name}'), int(array_position(names, '{name}')), 0) - 1"


@cache
def _extract_field(name: str) -> Column:
    return unquote(get("_fields", f"_at_{name}")).alias(name)


class CsvFiles:
    """Source CSV files, given as rows of ``feed``, ``file_name``, ``line_no`` and ``line_text``.

    A file's header is its first non-blank line. Files whose ``feed`` is not in ``tables`` are
    ignored.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        tables: Sequence[Table] = FEEDS,
        *,
        ignore_case: bool = False,
    ):
        self._tables = tuple(tables)
        self._lines = _filter_by_tables(lines_df, tables)
        non_blank_line_no = when(~is_blank(col("line_text")), col("line_no"))
        header = min_by("line_text", non_blank_line_no)
        header_names = transform(
            split_fields(lower(header) if ignore_case else header), unquote
        )
        headers_df = self._lines.groupBy(FILE_KEYS).agg(
            coalesce(header_names, array()).alias("names"),
            F.min(non_blank_line_no).alias("header_line_no"),
            (F.max("line_no") - F.min("line_no") + 1).alias("line_span"),
        )
        self.headers = stage(headers_df)

    @locked_cached_property
    def _huge_files(self) -> HotGroups:
        return find_hot_groups(self._lines, FILE_KEYS)

    @locked_cached_property
    def _has_few_files(self) -> bool:
        return fits_broadcast(self.headers)

    def _join_files(
        self, lines_df: DataFrame, file_metadata_df: DataFrame
    ) -> DataFrame:
        if self._has_few_files:
            return lines_df.join(broadcast(file_metadata_df), FILE_KEYS)
        return lookup(
            lines_df,
            file_metadata_df,
            FILE_KEYS,
            hot=self._huge_files,
            deal_by="line_no",
        )

    def header_report(self) -> DataFrame:
        """Return one row per file listing the missing and extra columns in its header."""
        declared_columns = _declared_columns(self._tables)
        missing_columns = array_except(declared_columns, "names")
        extra_columns = array_remove(array_except("names", declared_columns), "")
        return self.headers.select(
            *FILE_KEYS,
            join_sorted_distinct(missing_columns).alias("missing_columns"),
            join_sorted_distinct(extra_columns).alias("extra_columns"),
            (size(missing_columns) == 0).alias("is_valid"),
        )

    def rows(self, *tables: Table) -> DataFrame:
        """Return every non-blank line after the header for the given tables (default: all).

        Adds ``expected_fields``, ``found_fields`` and the unquoted text of each declared column,
        which is null if the column is missing from the header or the line is too short.
        """
        return self._bind(self._lines, self.headers, tables or self._tables)

    def _bind(
        self, lines_df: DataFrame, headers_df: DataFrame, tables: Sequence[Table]
    ) -> DataFrame:
        columns = _all_columns(tables)
        layouts_df = headers_df.withColumn(
            "_declared", _declared_columns(self._tables)
        ).selectExpr(
            *headers_df.drop("names").columns,
            "bigint(size(names)) AS expected_fields",
            *(f"{_header_index_sql(name)} AS _at_{name}" for name in columns),
        )
        lines_df = _filter_by_tables(lines_df, tables).filter(
            ~is_blank(col("line_text"))
        )
        data_lines_df = self._join_files(lines_df, layouts_df).filter(
            "line_no > header_line_no"
        )
        split_df = block_predicate_pushdown(
            data_lines_df.withColumn("_fields", split_fields(col("line_text")))
        )
        passthrough_columns = [
            name for name in data_lines_df.columns if not name.startswith("_at_")
        ]
        field_count = expr("bigint(size(_fields)) AS found_fields")
        return split_df.select(
            *passthrough_columns, field_count, *map(_extract_field, columns)
        )

    def bad_lines(self) -> DataFrame:
        """Return the lines that lenient parsing skips (too many fields) or pads (too few)."""
        outcome = when(expr("found_fields > expected_fields"), "skipped").otherwise(
            "padded"
        )
        malformed_df = self.rows().filter("found_fields != expected_fields")
        count_columns = ["expected_fields", "found_fields"]
        return malformed_df.select(
            *FILE_KEYS, "line_no", "line_text", *count_columns, outcome.alias("outcome")
        )

    def records(self, *tables: Table) -> DataFrame:
        """Leniently parse ``tables`` (default: all), adding a 1-based ``record_no`` per file."""
        tables = tables or self._tables
        columns = _all_columns(tables)
        if not self._has_few_files:
            # Joining the lines to their headers requires a shuffle anyway.
            parsed_df = _apply_lenient_parsing(self.rows(*tables), columns).select(
                *FILE_KEYS, "line_no", *columns
            )
            running_count = {"seen": Earlier.count()}
            counted_df = running(
                parsed_df, FILE_KEYS, ["line_no"], running_count, hot=self._huge_files
            )
            return counted_df.select(
                *FILE_KEYS, (col("seen") + 1).alias("record_no"), *columns
            )
        # A file's consecutive lines within one partition form a run, usually a whole input split.
        sorted_df = _filter_by_tables(self._lines, tables).sortWithinPartitions(
            *FILE_KEYS, "line_no"
        )
        runs_df = sorted_df.withColumn(
            "run", monotonically_increasing_id() - col("line_no")
        )
        parsed_df = _apply_lenient_parsing(
            self._bind(runs_df, self.headers, tables), columns
        )
        staged_df = stage(
            with_scan_ids(parsed_df.select(*FILE_KEYS, "run", "line_no", *columns))
        )
        numbered_df = number_rows(staged_df, ["run"], F.min("line_no"), "record_no")
        return numbered_df.select(*FILE_KEYS, "record_no", *columns)

    def feeds(self, *lineage_columns: str) -> dict[str, DataFrame]:
        """Leniently parse the lines into one DataFrame per feed, keeping any ``lineage_columns``.

        ``row_seq`` is ordered by file name, then line number. A column missing from every file of
        a feed is omitted so that validation can report it.
        """
        offsets = {"lines_before": Earlier.total("line_span")}
        stage_file_offsets = partial(
            stage, running(self.headers, ["feed"], ["file_name"], offsets)
        )
        tasks = [stage_file_offsets, self._delivered_columns]
        headers_df, columns_by_feed = run_concurrently(self.headers.sparkSession, tasks)
        row_seq = expr("lines_before + (line_no - header_line_no) AS row_seq")
        feeds = {}
        for table in self._tables:
            available_columns = columns_by_feed.get(table.name, table.columns)
            columns = [name for name in table.columns if name in available_columns]
            parsed_df = _apply_lenient_parsing(
                self._bind(self._lines, headers_df, [table]), columns
            )
            feeds[table.name] = parsed_df.select(row_seq, *columns, *lineage_columns)
        return feeds

    def _delivered_columns(self) -> dict[str, list[str]]:
        """Map each feed that has files to the declared columns present in at least one file."""
        declared_name = explode_outer(
            array_intersect("names", _declared_columns(self._tables))
        ).alias("name")
        feed_columns_df = (
            self.headers.select("feed", declared_name)
            .groupBy("feed")
            .agg(collect_set("name"))
        )
        return dict(feed_columns_df.collect())


def _apply_lenient_parsing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop lines with too many fields and convert missing values to null."""
    valid_df = df.filter("found_fields <= expected_fields")
    return valid_df.withColumns({name: present_text(name) for name in columns})
