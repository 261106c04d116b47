"""Hourly city metrics from all three feeds, and weather and pollution effects on bike usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.domain import EPISODE_THRESHOLDS
from citylake.functions.times import HOUR
from citylake.operators.cross.daily import (
    CALM_BELOW_MS,
    HOT_ABOVE_C,
    MILD_FROM_C,
    MILD_TO_C,
    WINDY_FROM_MS,
)
from citylake.operators.frames import union_tables, filter_not_null

_CITY_HOUR_KEYS = ["city", "hour_start"]


def merge_city_hourly(
    air_df: DataFrame, weather_df: DataFrame, bikes_df: DataFrame, moves_df: DataFrame
) -> DataFrame:
    """Merge the hourly tables into one row per city and hour; missing movement totals become 0."""
    # A union plus one aggregation needs a single shuffle; chained full joins would need one each.
    unioned_df = union_tables(air_df, weather_df, bikes_df, moves_df)
    aggregations = [
        F.max(name).alias(name)
        for name in unioned_df.columns
        if name not in _CITY_HOUR_KEYS
    ]
    merged_df = unioned_df.groupBy(_CITY_HOUR_KEYS).agg(*aggregations)
    return merged_df.fillna(0, ["bikes_moved", "observed_seconds"])


def rain_effect(weather_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Compare each city's bikes moved per observed station-hour between rainy and dry hours."""
    return _compare_activity_by_condition(
        moves_df.join(weather_df, _CITY_HOUR_KEYS), F.col("is_rainy"), "rainy", "dry"
    )


def pollution_effect(
    air_df: DataFrame,
    moves_df: DataFrame,
    threshold: float = EPISODE_THRESHOLDS["pm25"],
) -> DataFrame:
    """Compare each city's bikes moved per observed station-hour between polluted and clean hours.

    An hour is polluted if its mean PM2.5 exceeds ``threshold``.
    """
    return _compare_activity_by_condition(
        moves_df.join(air_df, _CITY_HOUR_KEYS),
        F.col("avg_pm25") > threshold,
        "polluted",
        "clean",
    )


def weather_bands(
    weather_df: DataFrame, bikes_df: DataFrame, moves_df: DataFrame
) -> DataFrame:
    """Aggregate bike activity and fill rate by temperature band and wind band."""
    temperature = F.col("avg_temperature")
    wind_speed = F.col("avg_wind_speed")
    temp_band = (
        F.when(temperature < MILD_FROM_C, "cool")
        .when(temperature <= MILD_TO_C, "mild")
        .when(temperature <= HOT_ABOVE_C, "warm")
        .otherwise("hot")
    )
    wind_band = (
        F.when(wind_speed < CALM_BELOW_MS, "calm")
        .when(wind_speed < WINDY_FROM_MS, "moderate")
        .otherwise("windy")
    )
    return (
        moves_df.join(
            filter_not_null(weather_df, "avg_temperature", "avg_wind_speed"),
            _CITY_HOUR_KEYS,
        )
        .join(bikes_df, _CITY_HOUR_KEYS, "left")
        .groupBy(temp_band.alias("temp_band"), wind_band.alias("wind_band"))
        .agg(
            F.count("*").alias("city_hours"),
            _move_rate(F.lit(True)).alias("move_rate"),
            F.avg("avg_usage_pressure").alias("mean_usage"),
        )
    )


def _compare_activity_by_condition(
    hourly_df: DataFrame, condition: Column, true_label: str, false_label: str
) -> DataFrame:
    """Compare bike activity per city by ``condition``, ignoring hours where it is null."""
    condition_rate = F.col(f"{true_label}_rate")
    baseline_rate = F.col(f"{false_label}_rate")
    return (
        hourly_df.filter(condition.isNotNull())
        .groupBy("city")
        .agg(
            F.count_if(condition).alias(f"{true_label}_hours"),
            F.count_if(~condition).alias(f"{false_label}_hours"),
            _move_rate(condition).alias(f"{true_label}_rate"),
            _move_rate(~condition).alias(f"{false_label}_rate"),
        )
        .withColumn(
            "change_pct",
            F.try_divide(100 * (condition_rate - baseline_rate), baseline_rate),
        )
    )


def _move_rate(condition: Column) -> Column:
    """Aggregate bikes moved per observed station-hour over the hours matching ``condition``."""
    bikes_moved, observed_seconds = (
        F.sum(F.when(condition, F.col(c))) for c in ("bikes_moved", "observed_seconds")
    )
    return F.try_divide(bikes_moved * float(HOUR), observed_seconds)
