"""Maintain each appointment's treatment totals incrementally by applying deltas.

The sums are exact decimals, so retracting a treatment introduces no rounding error, and an
appointment with millions of treatments never needs a full recompute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from clinicstar.functions.amounts import exact_mean
from clinicstar.operators.frames import sum_or_zero

ADDITIVE_TOTALS = [
    "total_treatment_cost",
    "treatment_count",
    "total_treatment_duration",
]


def compute_total_deltas(signed_treatments: DataFrame) -> DataFrame:
    """Convert inserted (``sign`` 1) and retracted (-1) treatments to appointment total deltas."""
    return signed_treatments.selectExpr(
        "appointment_id",
        "if(sign > 0, cost, -cost) AS total_treatment_cost",
        "sign AS treatment_count",
        "if(sign > 0, duration_minutes, -duration_minutes) AS total_treatment_duration",
    )


def sum_contributions(contributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum existing totals and deltas per appointment, and compute any ``extra_aggs``."""
    totals = contributions.groupBy("appointment_id").agg(
        *(sum_or_zero(name).alias(name) for name in ADDITIVE_TOTALS), *extra_aggs
    )
    avg_cost = exact_mean(col("total_treatment_cost"), col("treatment_count"))
    return totals.withColumn("avg_treatment_cost", zeroifnull(avg_cost))
