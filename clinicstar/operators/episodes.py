"""Split each key's timeline into fixed-length episodes.

The first row starts an episode, the first row outside that episode starts the next, and so on.
Each boundary depends on the previous one, so this cannot be expressed as a window function.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    try_element_at,
    when,
)

from clinicstar.operators.frames import union_all
from clinicstar.operators.intervals import with_next_start
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.sizing import Limit
from clinicstar.operators.skew import find_hot_groups, lookup
from clinicstar.sources.scratch import stage


def number_episodes(
    df: DataFrame, key: str, tiebreaker: str, duration: timedelta
) -> DataFrame:
    """Add ``episode_no``, numbered from 1 per key in ``start_time`` order.

    ``tiebreaker`` must name a unique, non-null column.
    """
    if duration <= timedelta(0):
        raise ValueError("an episode must have a positive length")
    starts = df.select(key, "start_time")
    hot_groups = find_hot_groups(starts, [key])
    is_large_group = col("count") > Limit.HOT_GROUP_ROWS.of(df.sparkSession)
    large_groups = stage(starts.groupBy(key).count().filter(is_large_group).select(key))
    if large_groups.isEmpty():
        episode_starts = _find_starts_by_scan(starts, key, duration)
    else:
        episode_starts = _find_starts_by_scan(
            lookup(starts, large_groups, [key], "anti", hot_groups), key, duration
        ).unionByName(
            _find_starts_by_pointer_doubling(
                lookup(starts, large_groups, [key], "semi", hot_groups), key, duration
            )
        )
    # Episode markers have a null tiebreaker, so they sort before rows with the same start time.
    timeline = union_all([df, episode_starts.withColumn("_opens", lit(1))])
    numbered = running(
        timeline,
        [key],
        ["start_time", tiebreaker],
        {"episode_no": Earlier.total("_opens")},
        hot=hot_groups,
    )
    return numbered.filter(isnull("_opens")).drop("_opens")


def _find_starts_by_scan(starts: DataFrame, key: str, duration: timedelta) -> DataFrame:
    """Find episode starts by scanning sorted start times. Only for groups known to be small."""

    def append_if_new_episode(acc: Column, start: Column) -> Column:
        in_current_episode = start < try_element_at(acc, lit(-1)) + duration
        return when(in_current_episode, acc).otherwise(array_append(acc, start))

    timelines = starts.groupBy(key).agg(
        sort_array(collect_list("start_time")).alias("starts")
    )
    episode_starts = aggregate(
        "starts", array().cast("array<timestamp_ntz>"), append_if_new_episode
    )
    return timelines.select(key, explode(episode_starts).alias("start_time"))


def _find_starts_by_pointer_doubling(
    starts: DataFrame, key: str, duration: timedelta
) -> DataFrame:
    """Find episode starts for groups of any size using pointer doubling.

    Each start time points to the one that would begin the next episode. Each iteration follows the
    pointers from the episode starts found so far and then doubles their jump distance, so the
    number of iterations is logarithmic in the number of episodes.
    """
    node_keys = [key, "start_time"]
    distinct_starts = stage(starts.distinct())
    intervals = distinct_starts.withColumn("end_time", col("start_time") + duration)
    pointers = (
        with_next_start(intervals, [key], "start_time", "target")
        .select(*node_keys, "target")
        .dropna()
    )
    episode_starts = distinct_starts.groupBy(key).agg(
        F.min("start_time").alias("start_time")
    )
    while not (pointers := stage(pointers)).isEmpty():
        next_starts = episode_starts.join(pointers, node_keys).select(
            key, col("target").alias("start_time")
        )
        episode_starts = stage(episode_starts.unionByName(next_starts))
        first_hop = pointers.toDF(key, "origin", "start_time")
        two_hops = lookup(first_hop, pointers, node_keys)
        pointers = two_hops.select(key, col("origin").alias("start_time"), "target")
    return episode_starts
