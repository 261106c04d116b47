"""Machine learning queries on the feeds. Forecasts are trained on the days before ``start``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citylake.models import bikes, fog, pollution
from citylake.operators.air.levels import air_daily
from citylake.queries import inputs
from citylake.queries.cross import air_readings_with_weather
from citylake.queries.weather import weather_city_daily

FORECAST_START = date(2025, 10, 1)
FOG_START = date(2025, 1, 1)


def pollution_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on temperature, wind and pressure for each pollutant and city."""
    return pollution.fit_weather_regression(air_readings_with_weather(spark, data_dir))


def episode_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict the probability of a pollution episode from the weather, to allow early action."""
    air_daily_df = air_daily(inputs.air(spark, data_dir))
    return pollution.predict_episodes(
        air_daily_df, weather_city_daily(spark, data_dir), start
    )


def bike_fill_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Predict each station's fill rate one hour ahead, to support proactive rebalancing."""
    readings_df = inputs.bikes(spark, data_dir)
    return bikes.predict_fill_rate(
        readings_df, weather_city_daily(spark, data_dir), start
    )


def bike_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by daily usage pattern, such as residential, office or always empty."""
    return bikes.cluster_stations(inputs.bikes(spark, data_dir))


def fog_model(spark: SparkSession, data_dir: str, start: date = FOG_START) -> DataFrame:
    """Predict the probability of fog for each reading from its other measures."""
    return fog.predict_fog(inputs.weather(spark, data_dir), start)
