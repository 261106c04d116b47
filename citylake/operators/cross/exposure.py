"""As-of and spatial joins that enrich readings and stations with weather and air quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import CITY_RADIUS_KM, EPISODE_THRESHOLDS
from citylake.functions.times import HOUR
from citylake.operators.air.levels import site_daily_means
from citylake.operators.asof import asof_join
from citylake.operators.bikes.series import station_flows
from citylake.operators.spatial import nearest_within
from citylake.runtime import materialize


def join_latest_weather(
    air_df: DataFrame, weather_df: DataFrame, max_age_seconds: int = 6 * HOUR
) -> DataFrame:
    """As-of join each air reading to its city's latest weather within ``max_age_seconds``."""
    readings_df = air_df.select(
        "source_file", "site_no", "sensor_no", "city", "pollutant", "value", "timestamp"
    )
    return asof_join(readings_df, weather_df, ["city"], "weather_time", max_age_seconds)


def cyclist_exposure(
    series_df: DataFrame,
    air_df: DataFrame,
    max_km: float = CITY_RADIUS_KM,
    threshold: float = EPISODE_THRESHOLDS["pm25"],
) -> DataFrame:
    """Join each station's daily departures to that day's PM2.5 at the nearest monitoring site."""
    departures_df = materialize(
        station_flows(series_df, closing=["latitude", "longitude"])
        .filter(F.col("departures") > 0)
        .select("station_id", "date", "departures", "latitude", "longitude")
    )
    return nearest_within(
        departures_df, site_daily_means(air_df, "pm25"), ["date"], max_km
    ).select(
        "station_id",
        "date",
        "departures",
        "nearest.distance_km",
        "nearest.avg_pm25",
        (F.col("nearest.avg_pm25") > threshold).alias("exposed"),
    )
