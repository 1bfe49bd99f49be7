"""Parse CSV lines whose schema is not known in advance.

Spark's CSV reader applies one schema to all files by position and cannot distinguish an empty
trailing field from a missing one. Ingestion needs per-file headers and exact field counts per line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes and empty fields."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'^(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def can_continue_field(line: Column) -> Column:
    """Check whether the line validly continues a quoted field, with or without closing it."""
    return ~line.contains('"') | line.rlike(rf'^{_QUOTED_CONTENT_PATTERN}(?:",|"?\z)')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
