"""Exact, linearly interpolated percentiles.

Unlike Spark's built-in ``percentile``, these avoid merging a group's distinct values in one task.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lit, log1p, signum

from clinicstar.operators.running import Earlier, running
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.sources.scratch import stage

_BINS_PER_LOG_UNIT = 32
_BINS_PER_REFINEMENT = 4096

Value = Decimal | float


class Percentile(NamedTuple):
    """A percentile and the two data values it is interpolated between.

    No value lies strictly between ``lower`` and ``upper``. A data value is therefore at or above
    the percentile if and only if it is ``>= upper``, and above it if and only if it is
    ``> lower``. This lets callers flag rows without floating-point error.
    """

    value: float
    lower: Value
    upper: Value


def _percent_to_fraction(percent: float) -> Fraction:
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentile lies between 0 and 100, not at {percent}")
    return Fraction(str(percent)) / 100


def exact_percentile(
    rows: DataFrame, column: str, percent: float, weight: str | None = None
) -> Percentile | None:
    """Return the percentile of a column's non-null values, or ``None`` if there are none.

    ``weight`` names a column of positive counts, for pre-aggregated values.

    Builds a histogram and refines the bin containing the target rank until the adjacent values
    are known. Each pass scans one column and shuffles a few thousand counters; prices in cents
    take two passes.
    """
    quantile = _percent_to_fraction(percent)
    value = col(column)

    def collect_histogram(condition: Column, bin_position: Column) -> list[Row]:
        bin_size = F.sum(weight) if weight else count("*")
        bin_stats = (
            rows.filter(condition)
            .groupBy(floor(bin_position))
            .agg(
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                bin_size.alias("size"),
            )
        )
        return sorted(bin_stats.select("low", "high", "size").collect())

    signed_log = signum(value) * log1p(F.abs(value))
    bins = collect_histogram(value.isNotNull(), signed_log * _BINS_PER_LOG_UNIT)
    if not bins:
        return None
    target_rank = (sum(row.size for row in bins) - 1) * quantile
    while True:
        cum_counts = list(accumulate(row.size for row in bins))
        lower_idx = bisect_right(cum_counts, math.floor(target_rank))
        upper_idx = bisect_right(cum_counts, math.ceil(target_rank))
        low, high, bin_size = bins[lower_idx]
        if lower_idx != upper_idx or low == high:
            lower, upper = high, bins[upper_idx].low
            interpolated = Fraction(lower) + (target_rank % 1) * (
                Fraction(upper) - Fraction(lower)
            )
            return Percentile(float(interpolated), lower, upper)
        target_rank -= cum_counts[lower_idx] - bin_size
        bin_position = (value - lit(low)).cast("double") / float(high - low)
        bins = collect_histogram(
            value.between(low, high), bin_position * _BINS_PER_REFINEMENT
        )


def exact_percentile_by(
    rows: DataFrame, keys: Sequence[str], column: str, percent: float
) -> DataFrame:
    """Return each group's ``percentile`` and the adjacent ``lower`` and ``upper`` data values.

    Rows are pre-aggregated into value counts, so only distinct values are sorted.
    """
    quantile = _percent_to_fraction(percent)
    counts = stage(rows.filter(isnotnull(column)).groupBy(*keys, column).count())
    hot_groups = find_hot_groups(counts, keys)
    # Ranks are zero-based and scaled by the quantile's denominator so they remain integers.
    target_ranks = counts.groupBy(*keys).agg(
        ((F.sum("count") - 1) * quantile.numerator).alias("place")
    )
    ranked = running(
        counts, keys, [column], {"below": Earlier.total("count")}, hot=hot_groups
    )
    target_rank = col("place")
    count_below = col("below")
    scale = quantile.denominator
    neighbours = lookup(ranked, target_ranks, keys, hot=hot_groups).filter(
        ((count_below - 1) * scale < target_rank)
        & (target_rank < (count_below + col("count")) * scale)
    )
    bounds = neighbours.groupBy(*keys, "place").agg(
        F.min(column).alias("lower"), F.max(column).alias("upper")
    )
    interpolated = col("lower") + (col("upper") - col("lower")) * (
        target_rank % scale / scale
    )
    return bounds.select(*keys, interpolated.alias("percentile"), "lower", "upper")
