"""Helpers for building test input and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinicstar.operators.sizing import Limit
from clinicstar.queries.sql import statement
from clinicstar.schema import Table

ARRIVAL = datetime(2025, 1, 1)

# Force the large-input code paths on small tables: split skewed groups and disable broadcasts.
LARGE_INPUT_SETTINGS = {
    Limit.HOT_GROUP_ROWS.setting: "12",
    Limit.SMALL_INPUT_BYTES.setting: "0",
    Limit.BROADCAST_ROWS.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw_feed(
    spark: SparkSession, feed: Table, rows: Iterable[tuple], start: int = 1
) -> DataFrame:
    """Create a raw feed DataFrame with sequence numbers beginning at ``start``."""
    sequenced_rows = ((seq, *row, ARRIVAL) for seq, row in enumerate(rows, start))
    return table(spark, feed.raw_schema, sequenced_rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value for value in row if value is not None and not isinstance(value, float)
        ]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: str, arrived_before: str | None = None) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir``.

    If ``arrived_before`` is set, filter the feeds to rows received before that date.
    """
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            relation = conn.read_parquet(str(path))
            if arrived_before and "received_at" in relation.columns:
                relation = relation.filter(f"received_at < '{arrived_before}'")
            relation.create_view(path.stem)
        result = conn.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def sql_result(
    name: str, data_dir: str, arrived_before: str | None = None
) -> list[dict]:
    """Run the named library SQL statement in DuckDB and return its rows."""
    return run_sql(statement(name), data_dir, arrived_before)


def assert_matches(df: DataFrame, expected: list[dict]) -> None:
    """Assert that the columns and rows of ``df`` match ``expected``, ignoring ``load_timestamp``."""
    df = df.drop("load_timestamp")
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(collect_rows(df), [tuple(row.values()) for row in expected])
