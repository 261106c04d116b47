"""Per-station time series: bike movements between snapshots and periods in a critical state.

A station's series has at most one reading per second and is sorted one day at a time, so a window
partition never exceeds 97,200 rows (one day plus a three-hour lookback), even for a busy station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citylake.functions.times import (
    HOUR,
    add_seconds,
    seconds_between,
    utc_date,
    utc_hour,
)
from citylake.operators.bikes.clean import (
    FILE_ORDER_COLUMNS,
    NORMAL,
    READING_IDENTITY,
    station_day_partition_key,
)
from citylake.operators.dedup import in_lots, keep_first, keep_first_bucketed
from citylake.operators.frames import filter_not_null

# Readings further apart than this are too sparse to infer the activity between them.
MAX_STEP_SECONDS = 3 * HOUR


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the first reading in file order for each non-null station and timestamp."""
    valid_df = filter_not_null(readings_df, *READING_IDENTITY)
    return keep_first_bucketed(
        valid_df, station_day_partition_key(), READING_IDENTITY, FILE_ORDER_COLUMNS
    )


def build_station_series(
    readings_df: DataFrame, max_step_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Deduplicate readings and add the step (time and bike deltas) from each previous reading.

    Adds ``date``, ``step_seconds``, the ``change`` in bikes and the ``previous_state``. The last
    three are null if there is no previous reading within ``max_step_seconds``.
    """
    # Replicate end-of-day readings into the next day's window, where they may start its first step.
    reading_date = utc_date("timestamp")
    window_dates = F.sequence(
        reading_date, utc_date(add_seconds("timestamp", max_step_seconds))
    )
    exploded_df = filter_not_null(readings_df, *READING_IDENTITY).withColumn(
        "date", F.explode(window_dates)
    )
    # Deduplication and the lag window share a single shuffle and sort.
    partition_keys = "_lot", "station_id", "date"
    bucketed_df = in_lots(exploded_df, F.hash("station_id", "date"))
    time_window = Window.partitionBy(*partition_keys).orderBy("timestamp")
    elapsed_seconds = seconds_between(F.lag("timestamp").over(time_window), "timestamp")
    step_columns = {
        "step_seconds": elapsed_seconds,
        "change": F.col("bikes_available") - F.lag("bikes_available").over(time_window),
        "previous_state": F.lag("state").over(time_window),
    }
    is_valid_step = elapsed_seconds <= max_step_seconds
    return (
        keep_first(bucketed_df, [*partition_keys, "timestamp"], FILE_ORDER_COLUMNS)
        .withColumns(
            {name: F.when(is_valid_step, value) for name, value in step_columns.items()}
        )
        .filter(F.col("date") == reading_date)
        .drop("_lot")
    )


def get_latest_readings(
    readings_df: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Return the latest reading per station and ``period``, adding it as column ``period_name``."""
    valid_df = filter_not_null(readings_df, *READING_IDENTITY).withColumn(
        period_name, period
    )
    bucket = F.hash("station_id", F.to_date(period_name))
    latest_first = [F.desc("timestamp"), *FILE_ORDER_COLUMNS]
    return keep_first_bucketed(
        valid_df, bucket, ["station_id", period_name], latest_first
    )


def station_flows(series_df: DataFrame, closing: Sequence[str] = ()) -> DataFrame:
    """Estimate each station's daily departures and arrivals from changes between snapshots.

    Each column in ``closing`` takes its last non-null value of the day.
    """
    return series_df.groupBy("station_id", "date").agg(
        F.count("*").alias("readings"),
        F.sum(F.greatest(F.negative("change"), F.lit(0))).alias("departures"),
        F.sum(F.greatest("change", F.lit(0))).alias("arrivals"),
        F.coalesce(F.sum("step_seconds"), F.lit(0)).alias("observed_seconds"),
        *[
            F.max_by(c, F.when(F.isnotnull(c), F.col("timestamp"))).alias(c)
            for c in closing
        ],
    )


def daily_peaks(series_df: DataFrame) -> DataFrame:
    """Find the hour with the most bikes moved per town and day; ties go to the earliest hour."""
    return (
        filter_not_null(series_df, "ville")
        .filter(F.col("change") != 0)
        .groupBy("ville", "date", utc_hour("timestamp").alias("hour"))
        .agg(F.sum(F.abs("change")).alias("moves"))
        .groupBy("ville", "date")
        .agg(
            F.min_by("hour", F.struct(F.negative("moves"), "hour")).alias("peak_hour"),
            F.max("moves").alias("peak_moves"),
            F.sum("moves").alias("day_moves"),
        )
        .withColumn("peak_share", F.col("peak_moves") / F.col("day_moves"))
    )


def critical_spells(series_df: DataFrame) -> DataFrame:
    """Find runs of consecutive readings in which a station stayed nearly empty or nearly full.

    Runs are first detected within each day. Only a day's first and last runs can span midnight, so
    only those are then sorted per station and merged across days.
    """
    is_run_start = ~F.col("state").eqNullSafe(F.col("previous_state"))
    segment_id = F.count_if(is_run_start).over(
        _station_day_window().orderBy("timestamp")
    )
    segments_df = (
        series_df.withColumn("piece", segment_id)
        .groupBy("station_id", "date", "piece", "state")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("readings"),
        )
        .withColumn("last_piece", F.max("piece").over(_station_day_window()))
        .filter(F.col("state") != NORMAL)
    )
    # Segment 0 holds the readings that continue a run from an earlier day.
    is_new_run = F.col("piece") > 0
    intraday_run_key = F.when(
        is_new_run & (F.col("piece") < F.col("last_piece")), F.col("start_time")
    )
    time_window = Window.partitionBy("station_id", "apart").orderBy("start_time")
    return (
        segments_df.withColumn("apart", intraday_run_key)
        .withColumn("spell", F.count_if(is_new_run).over(time_window))
        .groupBy("station_id", "apart", "spell", "state")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            seconds_between(F.min("start_time"), F.max("end_time")).alias(
                "duration_seconds"
            ),
            F.sum("readings").alias("readings"),
        )
        .drop("apart", "spell")
    )


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station_id", "date")
