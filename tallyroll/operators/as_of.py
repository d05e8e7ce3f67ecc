"""Forward as-of join: match each row to the first event with the same key at or after its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.times import epoch_hour
from tallyroll.operators.joins import join_null_safe, join_skewed
from tallyroll.storage.scratch import materialize


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    spread_by: str,
) -> DataFrame:
    """Add ``event``: a struct of the next event's time and other columns, or null if there is none.

    Ties between simultaneous events go to the smallest struct. To avoid joining a row to every event
    for its key or sorting a key's full timeline, one window runs over the distinct timestamps within
    each hour and another over the hourly buckets.
    """
    payload_columns = events.drop(*keys, event_time).columns
    event_structs = events.select(
        *keys,
        F.col(event_time).alias(row_time),
        F.struct(event_time, *payload_columns).alias("event")
    )
    timeline = materialize(
        event_structs.unionByName(df.select(*keys, row_time), allowMissingColumns=True)
        .filter(F.col(row_time).isNotNull())
        .groupBy(*keys, row_time)
        .agg(F.min("event").alias("event"))
        .withColumn("_hour", epoch_hour(F.col(row_time)))
    )
    later_hours_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_hour = (
        timeline.groupBy(*keys, "_hour")
        .agg(F.min("event").alias("event"))
        .select(
            *keys, "_hour", F.min("event").over(later_hours_window).alias("_beyond")
        )
    )
    same_hour_window = Window.partitionBy(*keys, "_hour").orderBy(F.desc(row_time))
    next_within_hour = timeline.withColumn(
        "event", F.min("event").over(same_hour_window)
    )
    next_events = (
        join_null_safe(next_within_hour, next_after_hour, [*keys, "_hour"])
        .select(*keys, row_time, F.coalesce("event", "_beyond").alias("event"))
        .filter(F.col("event").isNotNull())
    )
    return join_skewed(df, next_events, [*keys, row_time], spread_by=spread_by)
