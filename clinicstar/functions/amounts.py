"""Exact decimal arithmetic on costs and other amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rtrim, try_divide, when

from clinicstar.schema import AMOUNT_MEAN


def exact_mean(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count to 13 decimal places; return null if the count is 0."""
    divisor = count.cast("decimal(14,0)")
    # Dividing the full-precision sum keeps only nine decimals, so use it only if the cast overflows.
    quotients = [
        try_divide(dividend, divisor)
        for dividend in (total.try_cast("decimal(24,9)"), total)
    ]
    return coalesce(*(quotient.cast(AMOUNT_MEAN) for quotient in quotients))


def strip_trailing_zeros(amount: Column) -> Column:
    """Format a decimal as a string without trailing zeros: ``62.500000000`` becomes ``62.5``."""
    text = amount.cast("string")
    has_plain_fraction = text.contains(".") & ~text.contains("E")
    trimmed = rtrim(rtrim(text, lit("0")), lit("."))
    return when(amount == 0, "0").when(has_plain_fraction, trimmed).otherwise(text)
