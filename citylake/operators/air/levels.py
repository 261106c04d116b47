"""Aggregate Silver air readings into pollutant levels by day, hour, site and sensor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.domain import EPISODE_THRESHOLDS, POLLUTANTS, Thresholds
from citylake.functions.numbers import (
    decimal_mean,
    decimal_sum,
    mean_from_sum,
    sum_columns,
)
from citylake.functions.times import HOUR, floor_time, utc_date, utc_hour
from citylake.operators.frames import union_tables, filter_not_null


def pollutant_daily(
    air: DataFrame, thresholds: Thresholds = EPISODE_THRESHOLDS
) -> DataFrame:
    """Compute mean, max and count by city, UTC day and pollutant; flag means above threshold."""
    return (
        air.groupBy("city", utc_date("timestamp").alias("date"), "pollutant")
        .agg(*_level_aggs())
        .withColumn("threshold_exceeded", _exceeds_threshold("avg_value", thresholds))
    )


def air_daily(air: DataFrame, thresholds: Thresholds = EPISODE_THRESHOLDS) -> DataFrame:
    """Return one row per city and day, with each pollutant's mean and the episode flag."""
    return air_daily_from_totals(daily_totals(air), thresholds)


def daily_totals(air: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``total`` and ``readings`` count per ``by``, city, day and pollutant."""
    return air.groupBy(
        *by, "city", utc_date("timestamp").alias("date"), "pollutant"
    ).agg(decimal_sum(F.col("value")).alias("total"), F.count("*").alias("readings"))


def air_daily_from_totals(
    totals: DataFrame, thresholds: Thresholds = EPISODE_THRESHOLDS
) -> DataFrame:
    """Compute ``air_daily`` from the output of ``daily_totals``."""
    mean = mean_from_sum("total", "readings")
    means = [
        F.max(_value_for_pollutant(code, mean)).alias(f"avg_{code}")
        for code in POLLUTANTS
    ]
    return flag_episodes(totals.groupBy("date", "city").agg(*means), thresholds)


def air_daily_with_streamed(
    air: DataFrame, streamed_totals: DataFrame, held: DataFrame
) -> DataFrame:
    """Compute ``air_daily`` from the readings in ``air`` plus pre-aggregated streamed totals.

    ``streamed_totals`` contains ``daily_totals`` by ``source_file``. Totals are excluded if their
    file and city have readings in ``held``, since those readings duplicate or correct them.
    """
    join_keys = ["source_file", "city"]
    streamed_only = streamed_totals.join(
        held.select(join_keys).distinct(), join_keys, "left_anti"
    )
    totals = union_tables(daily_totals(air), streamed_only).groupBy(
        "city", "date", "pollutant"
    )
    return air_daily_from_totals(totals.agg(*sum_columns("total", "readings")))


def windowed_air_daily(
    air: DataFrame,
    watermark_delay: str = "2 hours",
    thresholds: Thresholds = EPISODE_THRESHOLDS,
) -> DataFrame:
    """Compute ``air_daily`` over a stream of Silver rows, for any sink, with bounded state.

    A daily window closes once event time is ``watermark_delay`` past its end. Readings that arrive
    for it after that are dropped.
    """
    windowed_df = (
        air.withWatermark("timestamp", watermark_delay)
        .groupBy(F.window("timestamp", "1 day"), "city")
        .agg(*_pollutant_mean_aggs(POLLUTANTS))
    )
    daily_df = windowed_df.select(
        utc_date("window.start").alias("date"), *windowed_df.columns[1:]
    )
    return flag_episodes(daily_df, thresholds)


def flag_episodes(
    daily_df: DataFrame, thresholds: Thresholds = EPISODE_THRESHOLDS
) -> DataFrame:
    """Add ``pollution_episode_flag``, which is true if any daily mean exceeds its threshold."""
    exceeded = [F.col(f"avg_{code}") > limit for code, limit in thresholds.items()]
    return daily_df.withColumn(
        "pollution_episode_flag", F.array_max(F.array(F.lit(False), *exceeded))
    )


def hourly_profile(air: DataFrame) -> DataFrame:
    """Compute pollutant levels by city and UTC hour of day, and their ratio to the overall mean."""
    city_pollutant_window = Window.partitionBy("city", "pollutant")
    total = F.sum(F.col("avg_value") * F.col("measurement_count")).over(
        city_pollutant_window
    )
    overall_mean = total / F.sum("measurement_count").over(city_pollutant_window)
    return (
        air.groupBy("city", "pollutant", utc_hour("timestamp").alias("heure"))
        .agg(*_level_aggs())
        .withColumn("relative_level", F.try_divide("avg_value", overall_mean))
    )


def rank_hotspot_sites(
    air: DataFrame, top_n: int = 10, min_readings: int = 24
) -> DataFrame:
    """Return each pollutant's ``top_n`` sites by mean, among those with enough readings."""
    site_keys = "city", "latitude", "longitude"
    levels = (
        filter_not_null(air, "latitude", "longitude")
        .groupBy("pollutant", *site_keys)
        .agg(*_level_aggs())
        .filter(F.col("measurement_count") >= min_readings)
    )
    rank = F.row_number().over(
        Window.partitionBy("pollutant").orderBy(F.desc("avg_value"), *site_keys)
    )
    return (
        levels.withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= top_n)
        .select("pollutant", F.col("rank_no").cast("bigint"), *levels.columns[1:])
    )


def site_daily_means(air: DataFrame, pollutant: str) -> DataFrame:
    """Compute one pollutant's mean, as ``avg_<pollutant>``, by UTC day and site coordinates."""
    return (
        filter_not_null(air, "latitude", "longitude")
        .filter(F.col("pollutant") == pollutant)
        .groupBy(utc_date("timestamp").alias("date"), "latitude", "longitude")
        .agg(decimal_mean(F.col("value")).alias(f"avg_{pollutant}"))
    )


def rolling_means(
    air: DataFrame, hours: int = 24, thresholds: Thresholds = EPISODE_THRESHOLDS
) -> DataFrame:
    """Compute each sensor's rolling mean over ``hours`` clock hours, for every hour with a reading.

    Readings are pre-aggregated by hour, so a sensor's window holds at most one row per hour.
    """
    keys = "sensor_id", "pollutant"
    hourly = (
        filter_not_null(air, "sensor_id")
        .groupBy(*keys, floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(decimal_sum(F.col("value")).alias("total"), F.count("*").alias("readings"))
    )
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-(hours - 1) * HOUR, 0)
    )
    reading_count = F.sum("readings").over(rolling_window)
    return hourly.select(
        *keys,
        "hour_start",
        mean_from_sum(F.sum("total").over(rolling_window), reading_count).alias(
            "rolling_mean"
        ),
        reading_count.alias("measurement_count"),
        F.count("*").over(rolling_window).alias("hours_covered"),
    ).withColumn("threshold_exceeded", _exceeds_threshold("rolling_mean", thresholds))


def pollutant_percentiles(air: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p98 by city and pollutant, per month and overall (period ``all``).

    The estimates use mergeable quantile sketches with a relative rank error of ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    month = F.date_format(utc_date("timestamp"), "yyyy-MM")
    return (
        air.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("city", "pollutant", "period")
        .agg(
            F.count("*").alias("measurement_count"),
            *[
                F.get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def air_city_hourly(air: DataFrame) -> DataFrame:
    """Compute mean PM2.5, NO2 and ozone by city and UTC hour, for every hour with any reading."""
    hour = floor_time("timestamp", HOUR).alias("hour_start")
    return air.groupBy("city", hour).agg(*_pollutant_mean_aggs(["pm25", "no2", "o3"]))


def _value_for_pollutant(code: str, value: Column) -> Column:
    return F.when(F.col("pollutant") == code, value)


def _pollutant_mean_aggs(codes: Sequence[str]) -> list[Column]:
    return [
        decimal_mean(_value_for_pollutant(code, F.col("value"))).alias(f"avg_{code}")
        for code in codes
    ]


def _level_aggs() -> list[Column]:
    return [
        decimal_mean(F.col("value")).alias("avg_value"),
        F.max("value").alias("max_value"),
        F.count("*").alias("measurement_count"),
    ]


def _exceeds_threshold(mean_col: str, thresholds: Thresholds) -> Column:
    """Check if ``mean_col`` exceeds the threshold of the row's pollutant; false if it has none."""
    conditions = [
        _value_for_pollutant(code, F.col(mean_col) > limit)
        for code, limit in thresholds.items()
    ]
    return F.coalesce(*conditions, F.lit(False))
