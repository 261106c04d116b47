"""Gaps-and-islands operators that merge consecutive days or nearby intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.times import seconds_between


def find_consecutive_day_runs(
    daily_df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive dates per key, with ``aggregations`` applied.

    ``daily_df`` must have at most one row per key and ``date``, so the number of days bounds the
    size of each window partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    return (
        daily_df.withColumn("_run", F.date_sub("date", row_number))
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("day_count"),
            *aggregations,
        )
        .drop("_run")
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    *aggregations: Column
) -> DataFrame:
    """Merge each key's ``start_time``-``end_time`` intervals at most ``max_gap_seconds`` apart.

    Each key is sorted in a single task, so pre-aggregate raw readings into time buckets first.
    """
    time_window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    previous_max_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_opens", seconds_between(previous_max_end, "start_time") > max_gap_seconds
        )
        .withColumn("_run", F.count_if("_opens").over(time_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *aggregations,
        )
        .drop("_run")
    )
