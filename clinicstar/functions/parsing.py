"""Parse raw strings into typed values. Unparseable values become null instead of raising.

Each parser validates the format before casting. Spark's casts alone are too permissive (they accept
``12d``, a bare year or a time zone suffix) and are slow on invalid input.
"""

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from clinicstar.functions.text import strip_to_null
from clinicstar.schema import AMOUNT, FieldType

# Null markers exported by spreadsheets and dataframe libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ISO_LAYOUT = "ISO"

_MANTISSA_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = rf"[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?"
# Zero with any exponent, and numbers so small that expanding them would stall a task.
_ZERO_OR_UNDERFLOW_PATTERN = rf"[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}})"
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"
)
_LAYOUT_PARTS = {
    "YYYY": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "DD": r"(?<day>\d\d)",
}


def _anchor_pattern(pattern: str) -> str:
    """Anchor a regex to the whole string, allowing surrounding ASCII whitespace."""
    return rf"\A\s*+{pattern}\s*+\z"


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


@cache
def present_text(column: str) -> Column:
    """Return the named column with missing-value tokens replaced by null."""
    return null_if_missing(col(column))


def to_number(text: Column) -> Column:
    """Parse a decimal below 10^19 to nine places. ``inf``, ``$5`` and ``5,00`` become null."""
    return coalesce(
        when(text.rlike(_anchor_pattern(_NUMBER_PATTERN)), text.try_cast(AMOUNT)),
        when(
            text.rlike(_anchor_pattern(_ZERO_OR_UNDERFLOW_PATTERN)), lit(0).cast(AMOUNT)
        ),
    )


def to_id(text: Column) -> Column:
    """Parse an integer ID, truncating any fraction: ``0012``, ``12.7`` and ``1.2e1`` are all 12."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).otherwise(
        to_number(text).try_cast("bigint")
    )


def to_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` and an optional time as a microsecond-precision ``timestamp_ntz``."""
    return when(
        text.rlike(_anchor_pattern(_TIMESTAMP_PATTERN)), text.try_cast("timestamp_ntz")
    )


def to_date(text: Column, layout: str = ISO_LAYOUT) -> Column:
    """Parse a date in the ``layout`` format: ``ISO``, or a template such as ``DD.MM.YYYY``."""
    if layout == ISO_LAYOUT:
        return to_time(text).cast("date")
    parts = re.split("(YYYY|MM|DD)", layout)
    if sorted(parts[1::2]) != sorted(_LAYOUT_PARTS):
        raise ValueError(
            f"a date layout needs YYYY, MM and DD once each, not {layout!r}"
        )
    pattern = _anchor_pattern(
        "".join(_LAYOUT_PARTS.get(part, re.escape(part)) for part in parts)
    )
    iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), to_date(iso_text))


def to_flag(text: Column) -> Column:
    """Parse a case-insensitive ``true`` or ``false`` as a boolean."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


_PARSERS = {
    FieldType.ID: to_id,
    FieldType.NUMBER: to_number,
    FieldType.DATE: to_date,
    FieldType.TIME: to_time,
    FieldType.FLAG: to_flag,
}


def is_text(field_type: FieldType) -> bool:
    """Check whether the field type is free text that needs no parsing."""
    return field_type not in _PARSERS


def parse_as(
    text: Column, field_type: FieldType, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Parse ``text`` as ``field_type``, returning null if it is missing or invalid."""
    if not is_text(field_type):
        return _PARSERS[field_type](text)
    value = null_if_missing(text, missing_tokens)
    return strip_to_null(value) if field_type is FieldType.STRIPPED_TEXT else value
