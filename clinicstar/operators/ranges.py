"""Approximate a set of keys with a few range predicates so Parquet scans can skip pages."""

from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import DecimalType, IntegralType

_MAX_RANGES = 48
_BINS = 1024


def within_ranges_of(values: DataFrame, name: str) -> Column:
    """Build a predicate on column ``name`` that matches all ``values`` with few false positives.

    The widest gaps are excluded, so one outlier or placeholder ID does not force a full table scan.
    """
    keys_df = values.select(name).dropna()
    if isinstance(keys_df.schema[name].dataType, IntegralType | DecimalType):
        ranges = _occupied_ranges(keys_df, col(name))
    elif len(distinct_keys := keys_df.distinct().take(_MAX_RANGES + 1)) <= _MAX_RANGES:
        return col(name).isin([key for (key,) in distinct_keys])
    else:
        ranges = keys_df.agg(F.min(name), F.max(name)).collect()
    return reduce(or_, (col(name).between(*bounds) for bounds in ranges), lit(False))


def _occupied_ranges(keys_df: DataFrame, key: Column) -> list[tuple]:
    """Derive key ranges from histogram gaps, refining while each pass halves their total span.

    Each pass shuffles only the min and max of each non-empty bin, regardless of the number of keys.
    """
    low, high = keys_df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    ranges, total_span = [(low, high)], float(high - low)
    while total_span:
        bin_width = total_span / _BINS
        bin_idx = floor((key.cast("double") - float(low)) / bin_width)
        bins = sorted(keys_df.groupBy(bin_idx).agg(F.min(key), F.max(key)).collect())
        gaps = [
            (left[2], right[1])
            for left, right in pairwise(bins)
            if right[1] - left[2] > bin_width
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        edges = [low, *sorted(chain.from_iterable(widest_gaps)), high]
        ranges = list(zip(edges[::2], edges[1::2], strict=True))
        previous_span = total_span
        total_span = float(sum(end - start for start, end in ranges))
        if 2 * total_span > previous_span:
            break
    return ranges
