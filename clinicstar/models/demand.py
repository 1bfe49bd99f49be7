"""Forecast the daily number of treatments of each type.

The expected daily count is the product of the type's recent weekly level, its share for that
weekday, and a seasonal factor from total demand over the same weeks of the previous year. Weekday
shares of low-volume types are shrunk toward the global shares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from clinicstar.operators.frames import sum_or_zero
from clinicstar.sources.scratch import stage

_RECENT_WEEKS = 8
_YEAR_DAYS = 52 * 7
# Prior weights, in treatments, for the global weekday shares and for a seasonal factor of 1.
_WEEKDAY_PRIOR = 200
_SEASON_PRIOR = 500
# Last year's pattern is weak evidence, so the seasonal adjustment is capped at this factor.
_SEASON_LIMIT = 1.25


def daily_demand(treatments: DataFrame) -> DataFrame:
    """Return the ``count`` of treatments per ``treatment_type`` and visit ``day``."""
    day = col("start_time").cast("date").alias("day")
    return treatments.groupBy("treatment_type", day).count()


def forecast_demand(demand: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each type seen before that date.

    ``forecast_count`` is the median of a Poisson count, which minimises the absolute error.
    """
    offset = datediff("day", lit(start_date))
    recent_days = 7 * _RECENT_WEEKS
    season_days = min(days, _YEAR_DAYS)

    def sum_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    def sum_period(start: int, length: int) -> Column:
        return sum_where(offset.between(start, start + length - 1))

    weekdays = range(7)
    history = demand.filter(offset < 0)
    type_stats = stage(
        history.groupBy("treatment_type").agg(
            F.sum("count").alias("total"),
            array([sum_where(F.weekday("day") == day) for day in weekdays]).alias(
                "by_weekday"
            ),
            sum_period(-recent_days, recent_days).alias("recent"),
            sum_period(-_YEAR_DAYS - recent_days, recent_days).alias(
                "recent_last_year"
            ),
            sum_period(-_YEAR_DAYS, season_days).alias("ahead_last_year"),
        )
    )
    baseline = F.sum("recent_last_year") * season_days / recent_days
    ratio = (F.sum("ahead_last_year") + _SEASON_PRIOR) / (baseline + _SEASON_PRIOR)
    seasonality = greatest(least(ratio, lit(_SEASON_LIMIT)), lit(1 / _SEASON_LIMIT))
    shares = array([F.sum(get("by_weekday", day)) / F.sum("total") for day in weekdays])
    global_stats = type_stats.agg(
        struct(seasonality.alias("season"), shares.alias("shares"))
    ).scalar()

    weekday = F.weekday("forecast_day")
    smoothed_count = get("by_weekday", weekday) + _WEEKDAY_PRIOR * get(
        "common.shares", weekday
    )
    share = smoothed_count / (col("total") + _WEEKDAY_PRIOR)
    mean = col("recent") / _RECENT_WEEKS * share * col("common.season")
    horizon = sequence(lit(start_date), date_add(lit(start_date), days - 1))
    return (
        type_stats.withColumn("common", global_stats)
        .withColumn("forecast_day", explode(horizon))
        .select(
            "treatment_type",
            "forecast_day",
            floor(mean + 1 / 3).cast("double").alias("forecast_count"),
        )
    )


def backtest(demand: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Return the forecast from ``start_date``, joined with each day's ``actual_count``."""
    demand = stage(demand)
    actual = demand.selectExpr(
        "treatment_type", "day AS forecast_day", "count AS actual_count"
    )
    return (
        forecast_demand(demand, start_date, days)
        .join(actual, ["treatment_type", "forecast_day"], "left")
        .fillna({"actual_count": 0})
        .select(*actual.columns, "forecast_count")
    )
