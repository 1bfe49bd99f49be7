"""Tests for column expressions. All malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from clinicstar.functions.amounts import exact_mean, strip_trailing_zeros
from clinicstar.functions.clock import age_in_years, minutes_between, format_month
from clinicstar.functions.csv import split_fields, unquote
from clinicstar.functions.parsing import (
    null_if_missing,
    to_date,
    to_flag,
    to_id,
    to_number,
    to_time,
)
from clinicstar.functions.text import gender_code, strip_to_null, title_case
from tests.support import collect_rows, settings, table


@pytest.fixture(params=["true", "false"])
def check(request, spark):
    """Yield a helper that asserts an expression's output per input, with ANSI mode on and off."""

    def assert_expression(expression, expected: dict) -> None:
        df = table(spark, "text string", [(text,) for text in expected]).repartition(1)
        assert (
            dict(collect_rows(df.select("text", expression(col("text"))))) == expected
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_null_tokens_require_exact_match(check):
    unchanged = {text: text for text in (" ", " NULL", "Null", "NAN")}
    check(
        null_if_missing,
        dict.fromkeys([None, "", "NULL", "N/A", "None", "#N/A N/A"]) | unchanged,
    )


def test_parses_numbers(check):
    valid = {
        "012.50": "12.5",
        "\t.5\n": "0.5",
        "+5.": "5",
        "1.2E3": "1200",
        "1e000002": "100",
        "-0.0000000005": "-0.000000001",
        "0.00000000049": "0",
        "9999999999999999999.999999999": "9999999999999999999.999999999",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-99999999": "0",
    }
    invalid = [
        "1e19",
        "9999999999999999999.9999999995",
        "1e99999999999",
        "inf",
        "NaN",
        "12f",
    ]
    invalid += ["$5", "5,00", ".", "1e", "- 1", "\xa01", "١٢", "0x10", "1_0"]
    check(
        to_number,
        {text: Decimal(v) for text, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_parses_ids(check):
    valid = {
        "12.0": 12,
        "12.9": 12,
        "-0.9": 0,
        "1e3": 1000,
        " 7 ": 7,
        "12.9999999999": 13,
    }
    limits = {
        f"{2**53 + 1}.0": 2**53 + 1,
        f"{2**63 - 1}.9": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(to_id, valid | limits | dict.fromkeys([str(2**63), "12d", "ID-12", "NaN"]))


def test_parses_timestamps(check):
    valid = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        " 2024-02-29T10:00:01.5\t": datetime(2024, 2, 29, 10, 0, 1, 500_000),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid = [
        "2025",
        "2025-1-1",
        "2025-02-30",
        "0000-01-01",
        "01/02/2025",
        "now",
        "epoch",
    ]
    invalid_times = ["10", "24:00", "10:00:60", "10:00Z", "1:00:00.1234567"]
    invalid += [f"2025-01-01 {time_of_day}" for time_of_day in invalid_times]
    check(to_time, valid | dict.fromkeys(invalid))


def test_parses_dates_with_custom_format(check):
    invalid = dict.fromkeys(["3.4.1990", "03/04/1990", "30.02.1990", "01.01.0000"])
    check(
        lambda text: to_date(text, "DD.MM.YYYY"),
        {" 03.04.1990": date(1990, 4, 3)} | invalid,
    )
    with pytest.raises(ValueError, match="layout"):
        to_date(col("text"), "MM/YYYY")


def test_parses_booleans(check):
    check(to_flag, {"TRUE": True, "False": False} | dict.fromkeys(["yes", "1", "t"]))


def test_normalizes_names_and_genders(check):
    names = {
        "o'vand-KREL 3rd": "O'Vand-Krel 3Rd",
        "\xa0john  doe\nMD　": "John  Doe\nMd",
        "j.r. łoś": "J.R. Łoś",
        "ЯРА ユラ": "Яра ユラ",
        " \t ": None,
    }
    check(lambda text: title_case(strip_to_null(text)), names)
    check(
        gender_code,
        {"male": "M", "Female": "F", "m": "M", "other": "OTHER", None: None},
    )


def test_formats_amounts_without_trailing_zeros(check):
    formatted = {"100.000": "100", "62.50": "62.5", "0": "0", "-0.010": "-0.01"}
    check(lambda text: strip_trailing_zeros(to_number(text)), formatted)
    small_amounts = {"1e-7": Decimal("1e-7")}
    check(lambda text: to_number(strip_trailing_zeros(to_number(text))), small_amounts)


def test_exact_mean_preserves_decimal_precision(check):
    means = {"1": Decimal("0.3333333333333"), "9e18": Decimal("3e18")}
    check(lambda text: exact_mean(to_number(text).cast("decimal(38,9)"), lit(3)), means)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    cases = [
        ("2025-01-01 10:00", "2025-01-01 11:30", 90.0, "2025-01"),
        ("2025-03-09 02:30", "2025-03-09 03:15", 45.0, "2025-03"),
        ("1994-12-31 12:00:30", "1994-12-31 12:00", -0.5, "1994-12"),
        ("0001-01-01", None, None, "0001-01"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = table(spark, "a string, b string", [case[:2] for case in cases])
        start = to_time(col("a"))
        end = to_time(col("b"))
        assert (
            collect_rows(
                df.select("*", minutes_between(start, end), format_month(start))
            )
            == cases
        )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(check):
    ages = {"2021-02-28": 20, "2021-03-01": 21, "2024-02-29": 24, "2000-02-28": -1}
    check(lambda text: age_in_years(lit(date(2000, 2, 29)), to_time(text)), ages)


@examples(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=1, max_size=4), min_size=15
    )
)
def test_split_fields_round_trips_stdlib_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = table(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    fields = lines.select(transform(split_fields(col("line")), unquote))
    assert [row[0] for row in fields.collect()] == records


def test_long_quoted_field_is_not_truncated(check):
    text = 'a",' * 30_000
    line = '"' + text.replace('"', '""') + '",x'
    check(lambda column: unquote(split_fields(column)[0]), {line: text})
