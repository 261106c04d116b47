"""City-level weather aggregates by day, hour or timestamp, for joining with the other feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions.numbers import SCALE_TENTHS, to_fixed_point
from citylake.functions.times import HOUR, floor_time, utc_date
from citylake.operators.cities import filter_known_cities
from citylake.operators.frames import filter_not_null

# Thresholds on a city's daily means for flagging extreme heat, cold or wind.
HOT_ABOVE_C = 28
COLD_BELOW_C = 0
WINDY_ABOVE_MS = 12

_SCALES = {
    "temperature": SCALE_TENTHS,
    "wind_speed": SCALE_TENTHS,
    "pressure": SCALE_TENTHS,
    "visibility": 1,
}


def weather_city_daily(weather: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Aggregate weather by city and UTC day, weighting all readings equally.

    ``temp_anomaly`` is the daily mean minus the city's average daily mean for that calendar month.
    """
    flags = {
        "is_extreme_hot": F.col("avg_temperature") > HOT_ABOVE_C,
        "is_extreme_cold": F.col("avg_temperature") < COLD_BELOW_C,
        "is_extreme_wind": F.col("avg_wind_speed") > WINDY_ABOVE_MS,
        "is_rainy": F.col("is_rainy"),
    }
    monthly_baseline = F.avg("avg_temperature").over(
        Window.partitionBy("city", F.month("date"))
    )
    return (
        _aggregate_by_city(weather, station_cities, "date", utc_date("timestamp"))
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
        .withColumn("temp_anomaly", F.col("avg_temperature") - monthly_baseline)
        .select(schemas.column_names(schemas.WEATHER_DAILY))
    )


def weather_city_hourly(weather: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Aggregate weather by city and UTC hour; ``is_rainy`` is null without precipitation data."""
    hourly_stats = _aggregate_by_city(
        weather, station_cities, "hour_start", floor_time("timestamp", HOUR)
    )
    return hourly_stats.select(
        "city", "hour_start", "avg_temperature", "avg_wind_speed", "is_rainy"
    )


def weather_city_instants(weather: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Average temperature, wind and pressure of complete readings by city and ``weather_time``."""
    measures = "temperature", "wind_speed", "pressure"
    complete_readings = filter_not_null(weather, *measures)
    return _aggregate_by_city(
        complete_readings, station_cities, "weather_time", F.col("timestamp")
    ).select(
        "city", "weather_time", *[F.col(f"avg_{name}").alias(name) for name in measures]
    )


def _aggregate_by_city(
    weather: DataFrame, station_cities: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Aggregate weather readings by city and period.

    Readings are pre-aggregated by station before the catalog join, so the join shuffles one row
    per station and period regardless of how often a station reports.
    """
    station_stats = weather.groupBy("station_id", period.alias(period_name)).agg(
        *[
            F.sum(to_fixed_point(m, scale)).alias(f"{m}_sum")
            for m, scale in _SCALES.items()
        ],
        *[(F.count(m) * scale).alias(f"{m}_weight") for m, scale in _SCALES.items()],
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.bool_or(F.col("precipitation") > 0).alias("is_rainy"),
    )
    means = [
        F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_weight")).alias(f"avg_{m}")
        for m in _SCALES
    ]
    return (
        station_stats.join(filter_known_cities(station_cities), "station_id")
        .groupBy("city", period_name)
        .agg(
            *means,
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_wind_speed").alias("max_wind_speed"),
            F.bool_or("is_rainy").alias("is_rainy"),
        )
    )
