"""Interval operations that use a sweep line over sorted endpoints instead of a self-join.

Rows have a ``start_time`` and a later ``end_time``. Intervals are half-open, ``[start, end)``, so
back-to-back intervals do not overlap. ``tiebreaker`` names a unique column that orders rows with
the same start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from clinicstar.functions.clock import micros_between
from clinicstar.operators.running import Earlier, running


def to_boundary_events(df: DataFrame) -> DataFrame:
    """Explode each row into start (``step`` 1) and end (``step`` -1) events with timestamp ``at``."""

    def make_event(time_col: str, step: int) -> Column:
        return struct(col(time_col).alias("at"), lit(step).alias("step"))

    return df.select(
        "*", inline(array(make_event("start_time", 1), make_event("end_time", -1)))
    )


def with_open_interval_count(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, output_col: str
) -> DataFrame:
    """Add the number of earlier intervals in the group that are still open when a row starts."""
    events = running(
        to_boundary_events(df),
        keys,
        ["at", "step", tiebreaker],
        {output_col: Earlier.total("step")},
    )
    return events.filter("step = 1").drop("at", "step")


def with_incremental_coverage(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, output_col: str
) -> DataFrame:
    """Add the microseconds of each interval not covered by an earlier interval in its group.

    These values sum to the length of the union of the group's intervals.
    """
    with_max_end = running(
        df, keys, ["start_time", tiebreaker], {"_reach": Earlier.highest("end_time")}
    )
    uncovered_micros = micros_between(greatest("start_time", "_reach"), col("end_time"))
    return with_max_end.withColumn(output_col, greatest(uncovered_micros, lit(0))).drop(
        "_reach"
    )


def with_next_start(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, output_col: str
) -> DataFrame:
    """Add the earliest start in the group at or after each row's end, or null if there is none."""
    aggregates = {output_col: Earlier.nearest(when(col("step") == 1, col("at")))}
    events = running(
        to_boundary_events(df),
        keys,
        ["at", "step", tiebreaker],
        aggregates,
        descending=True,
    )
    return events.filter("step = -1").drop("at", "step")
