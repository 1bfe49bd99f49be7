"""Prefilter rows that a join or aggregation cannot affect, to avoid shuffling them.

Relevant keys are recorded in a bounded-size bitmap. Bit collisions produce false positives, which
cause extra rows to be shuffled but do not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField

from clinicstar.operators.sizing import Limit, is_small
from clinicstar.sources.scratch import stage

# Use a prime so that IDs with a fixed stride still spread across all bits.
_BITMAP_BITS = 127_999_981
_WORD_BITS = 64


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` is large and a full bitmap fits the session's broadcast limit."""
    return _BITMAP_BITS <= _WORD_BITS * Limit.BROADCAST_ROWS.of(
        df.sparkSession
    ) and not is_small(df)


def split_by_bitmap_filter(
    df: DataFrame, *key_tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match any of ``key_tables`` and rows that definitely do not.

    Each key table is matched on all of its columns, using null-safe equality.
    """
    if not should_prefilter(df):
        return df, df.limit(0)
    marked = df.withColumn("_is_noted", lit(False))
    for keys_df in key_tables:
        bit_idx = (
            sum(_key_to_long(df.schema[name]) for name in keys_df.columns)
            % _BITMAP_BITS
        )
        word_idx = floor(bit_idx / _WORD_BITS)
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_idx % _WORD_BITS).cast("int")
        )
        bitmap = stage(
            keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        is_bit_set = zeroifnull("_bits").bitwiseAND(mask) != 0
        marked = (
            marked.join(broadcast(bitmap), word_idx == col("_word"), "left")
            .withColumn("_is_noted", col("_is_noted") | is_bit_set)
            .drop("_word", "_bits")
        )
    candidates = marked.filter("_is_noted")
    unmatched = marked.filter("NOT _is_noted")
    return candidates.drop("_is_noted"), unmatched.drop("_is_noted")


def _key_to_long(field: StructField) -> Column:
    """Map a key to a bit index. Integers are not hashed, so adjacent IDs share a bitmap word."""
    value = col(field.name).try_cast(field.dataType)
    long_value = (
        value.cast("bigint")
        if isinstance(field.dataType, IntegralType)
        else xxhash64(value)
    )
    return zeroifnull(pmod(long_value, lit(_BITMAP_BITS)))
