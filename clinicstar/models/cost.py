"""Predict the cost of a treatment from its type and duration.

The model fits one line per type through the medians of its three duration terciles (Tukey's
resistant line), which makes it robust to the outlier charges that it is meant to detect.
The fewer treatments a type has, the more its slope is shrunk toward the global slope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
)

from clinicstar.functions.text import strip_to_null
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import replace_table

# Sentinel for the global fit over all treatments. Real types are trimmed, so it cannot collide.
_ANY_TYPE = " any "
# Prior weight, in treatments, for shrinking each type's slope toward the global slope.
_PRIOR_ROWS = 6


def _normalized_type() -> Column:
    """Trim and lower-case the treatment type so that its variants are fitted together."""
    return coalesce(lower(strip_to_null(col("treatment_type"))), lit(""))


@dataclass(frozen=True)
class CostModel:
    """Linear cost model stored as a table of ``kind``, ``intercept`` and ``slope``."""

    lines: DataFrame

    @classmethod
    def fit(cls, treatments: DataFrame) -> "CostModel":
        points = treatments.select(
            "treatment_id",
            explode(array(_normalized_type(), lit(_ANY_TYPE))).alias("kind"),
            col("duration_minutes").cast("double").alias("x"),
            col("cost").cast("double").alias("y"),
        )
        bounds = percentile_approx("x", [1 / 3, 2 / 3]).alias("cuts")
        with_bounds = lookup(
            points, stage(points.groupBy("kind").agg(bounds)), ["kind"]
        )
        tercile = expr("int(x > cuts[0]) + int(x > cuts[1])")
        medians = with_bounds.groupBy("kind", tercile).agg(
            percentile_approx("x", 0.5).alias("x"),
            percentile_approx("y", 0.5).alias("y"),
            count("*").alias("size"),
        )
        raw_slope = try_divide(
            max_by("y", "x") - min_by("y", "x"), F.max("x") - F.min("x")
        )
        type_stats = stage(
            medians.groupBy("kind")
            .agg(greatest(raw_slope, lit(0.0)), avg("x"), avg("y"), F.sum("size"))
            .toDF("kind", "rise", "x", "y", "size")
        )
        global_slope = (
            type_stats.filter(col("kind") == _ANY_TYPE).select("rise").scalar()
        )
        shrinkage = _PRIOR_ROWS / (col("size") + _PRIOR_ROWS)
        with_slope = type_stats.withColumn(
            "slope", col("rise") + shrinkage * (global_slope - col("rise"))
        )
        return cls(with_slope.selectExpr("kind", "y - slope * x AS intercept", "slope"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CostModel":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        replace_table(self.lines, path)

    def score(self, treatments: DataFrame) -> DataFrame:
        """Add ``predicted_cost``. Unseen types use the global fit; an empty model predicts 0."""
        lines = self.lines.select("kind", struct("intercept", "slope").alias("line"))
        global_line = lines.filter(col("kind") == _ANY_TYPE).select("line").scalar()
        joined = lookup(
            treatments.withColumn("kind", _normalized_type()), lines, ["kind"], "left"
        )
        predicted = expr("greatest(line.intercept + line.slope * duration_minutes, 0)")
        return joined.withColumn("line", coalesce("line", global_line)).select(
            *treatments.columns, predicted.alias("predicted_cost")
        )
