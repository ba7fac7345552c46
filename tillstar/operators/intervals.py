"""Count the intervals that are active on given days, without a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null
from tillstar.operators.joins import union_all
from tillstar.session import checkpoint


def count_active_intervals(
    df: DataFrame,
    group_col: str,
    intervals: Mapping[str, tuple[Column, Column]],
    days: Column,
) -> DataFrame:
    """For each group and each ``day`` in the ``days`` array, count the rows whose interval contains that day.

    Intervals are half-open: ``[start, end)``. A null start means an empty interval, and a null end an open-ended
    one. Each interval becomes a +1 event at its start and a -1 event at its end. Events are aggregated by day
    before the running total, so a window partition holds at most two rows per calendar day.
    """
    events = []
    for name, (start, end) in intervals.items():
        increment = F.coalesce(start < end, start.isNotNull()).cast("int")
        for day, delta in ((start, increment), (end, -increment)):
            deltas = [
                (delta if column == name else F.lit(0)).alias(column)
                for column in intervals
            ]
            events.append(F.struct(day.alias("day"), *deltas))
    daily_deltas = checkpoint(
        df.select(group_col, F.inline(F.array(*events)))
        .groupBy(group_col, "day")
        .agg(*[F.sum(name).alias(name) for name in intervals])
    )
    requested_days = (
        daily_deltas.select(group_col)
        .distinct()
        .withColumn("days", days)
        .select(group_col, F.explode("days").alias("day"), F.lit(True).alias("asked"))
    )
    running_window = Window.partitionBy(group_col).orderBy("day")
    return (
        union_all([daily_deltas.filter(F.col("day").isNotNull()), requested_days])
        .withColumns(
            {name: zero_if_null(F.sum(name).over(running_window)) for name in intervals}
        )
        .filter("asked")
        .drop("asked")
    )
