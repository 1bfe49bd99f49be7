"""String normalization for names and genders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps full gender labels to their codes.
GENDER_CODES = {"MALE": "M", "FEMALE": "F"}


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``o'vand-KREL 3rd`` gives ``O'Vand-Krel 3Rd``.

    ``initcap`` only starts a word after a space, so each run borrows one and gives it back.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def gender_code(text: Column) -> Column:
    """Uppercase the gender and map it to its code if one is defined."""
    upper = F.upper(text)
    codes = [when(upper == label, code) for label, code in GENDER_CODES.items()]
    return coalesce(*codes, upper)


def join_sorted_distinct(values: Column) -> Column:
    """Join an array's distinct non-null values with commas, sorted by code point."""
    return array_join(sort_array(array_distinct(values)), ",")
