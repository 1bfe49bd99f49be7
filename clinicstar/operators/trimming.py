"""Iteratively remove outliers from each group until convergence (sigma clipping).

Arithmetic is exact because boundary cases are common: given nine equal prices, any different tenth
price lies at exactly three standard deviations and must be kept.

Only a group's extreme values can be removed. Each Spark pass therefore aggregates a group into its
exact moments and its most extreme distinct values, then runs as many iterations as those tails
allow. Groups that exhaust a tail are processed in another pass with longer tails.
"""

import math
import sys
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    floor,
    sort_array,
    struct,
)

from clinicstar.operators.dedup import top_k_per_group
from clinicstar.operators.frames import union_all
from clinicstar.operators.skew import lookup
from clinicstar.schema import AMOUNT
from clinicstar.sources.scratch import stage

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_TAIL_SIZE = 64_000
_BILLION = 10**9
_LIMB_PAIRS = list(combinations_with_replacement(range(3), 2))


def trim_bounds(
    counts: DataFrame, sigmas: float = 3, tail_size: int = 1_000
) -> DataFrame:
    """Return each group's clipping bounds and the number of ``steps`` that removed values.

    ``counts`` has one row per string ``group`` and decimal ``value``, along with its ``count``.
    Each step removes all values more than ``sigmas`` population standard deviations from the
    mean. Values from ``low`` to ``high``, inclusive, are kept.
    """
    if sigmas < 1:
        raise ValueError("less than one standard deviation could remove a whole group")
    clip = partial(_clip_batches, sigmas=Fraction(str(sigmas)))
    schema = f"group string, low {AMOUNT}, high {AMOUNT}, steps bigint, settled boolean"
    counts, bounds_per_pass = _with_limbs(counts), []
    while True:
        bounds = stage(_summarise_groups(counts, tail_size).mapInArrow(clip, schema))
        bounds_per_pass.append(bounds)
        unconverged = bounds.filter("NOT settled")
        if unconverged.isEmpty():
            break
        inliers = lookup(counts, unconverged, ["group"]).filter(
            "value BETWEEN low AND high"
        )
        counts = stage(inliers.select(counts.columns))
        tail_size = min(8 * tail_size, _MAX_TAIL_SIZE)
    return (
        union_all(bounds_per_pass)
        .groupBy("group")
        .agg(
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.sum("steps").alias("steps"),
        )
    )


def _with_limbs(counts: DataFrame) -> DataFrame:
    """Split each value into three base-10^9 limbs: billionths, units and billions.

    A squared value has up to 56 digits and would overflow a decimal, but products of limbs fit.
    """
    integer_part = floor("value")
    billions = floor(integer_part * Decimal("1e-9"))
    limbs = [
        (col("value") - integer_part) * _BILLION,
        integer_part - billions * _BILLION,
        billions,
    ]
    return counts.withColumns(
        {f"limb_{i}": limb.cast("bigint") for i, limb in enumerate(limbs)}
    )


def _summarise_groups(counts: DataFrame, tail_size: int) -> DataFrame:
    def aggregate_tail(order: Column, output_col: str) -> DataFrame:
        extremes = top_k_per_group(counts, ["group"], [order], tail_size, "place")
        sorted_tail = sort_array(collect_list(struct("place", "value", "count")))
        return extremes.groupBy("group").agg(sorted_tail.alias(output_col))

    limbs = [col(f"limb_{i}").cast("decimal(11,0)") for i in range(3)]
    weight = col("count").cast("decimal(14,0)")
    moments = counts.groupBy("group").agg(
        F.sum("count").alias("size"),
        array([F.sum(limb * weight) for limb in limbs]).alias("sums"),
        array([F.sum(limbs[i] * limbs[j] * weight) for i, j in _LIMB_PAIRS]).alias(
            "products"
        ),
    )
    lower_tail = aggregate_tail(asc("value"), "lowest")
    upper_tail = aggregate_tail(desc("value"), "highest")
    return (
        moments.hint("merge")
        .join(lower_tail, "group")
        .hint("merge")
        .join(upper_tail, "group")
    )


def _clip_batches(
    batches: Iterator[pa.RecordBatch], sigmas: Fraction
) -> Iterator[pa.RecordBatch]:
    amount_type = pa.decimal128(28, 9)
    schema = pa.schema(
        {
            "group": "string",
            "low": amount_type,
            "high": amount_type,
            "steps": "int64",
            "settled": "bool",
        }
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_sigma_clip(row, sigmas) for row in batch.to_pylist()], schema
        )


def _sigma_clip(summary: dict, sigmas: Fraction) -> dict:
    """Clip one group until it converges or exhausts a tail, using integers scaled by 10^9."""
    lower_tail, upper_tail = (
        [
            (int(Fraction(entry["value"]) * _BILLION), entry["count"])
            for entry in reversed(tail)
        ]
        for tail in (summary["lowest"], summary["highest"])
    )
    size = summary["size"]
    total = sum(int(limb) * _BILLION**i for i, limb in enumerate(summary["sums"]))
    sum_of_squares = sum(
        int(product) * _BILLION ** (i + j) * (1 if i == j else 2)
        for (i, j), product in zip(_LIMB_PAIRS, summary["products"], strict=True)
    )
    low = lower_tail[-1][0]
    high = upper_tail[-1][0]
    steps = 0
    while lower_tail and upper_tail:
        scaled_margin = math.isqrt(
            math.floor(sigmas**2 * (size * sum_of_squares - total**2))
        )
        low = max(low, -((scaled_margin - total) // size))
        high = min(high, (total + scaled_margin) // size)
        outliers = []
        while lower_tail and lower_tail[-1][0] < low:
            outliers.append(lower_tail.pop())
        while upper_tail and upper_tail[-1][0] > high:
            outliers.append(upper_tail.pop())
        if not outliers:
            break
        steps += 1
        size -= sum(count for _, count in outliers)
        total -= sum(value * count for value, count in outliers)
        sum_of_squares -= sum(value**2 * count for value, count in outliers)
    return {
        "group": summary["group"],
        "low": Decimal(f"{low}e-9"),
        "high": Decimal(f"{high}e-9"),
        "steps": steps,
        "settled": bool(lower_tail and upper_tail),
    }
