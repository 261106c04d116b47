"""Cleaned input feeds for the queries, computed on the fly from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from citylake import schemas
from citylake.operators.air.clean import clean_air
from citylake.operators.bikes.clean import (
    clean_bikes,
    filter_valid_bikes,
    with_fill_rate,
)
from citylake.operators.bikes.rollups import prefilter_city_stations
from citylake.operators.cities import filter_known_cities
from citylake.operators.frames import sort_within_chunks
from citylake.operators.weather.clean import clean_weather
from citylake.operators.weather.stations import (
    skip_other_stations,
    map_stations_to_cities,
)
from citylake.runtime import materialize
from citylake.sources.landed import read_landed


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver weather rows."""
    return clean_weather(read_landed(spark, data_dir, "weather_obs"))


def city_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the city stations' Silver weather rows, and the city station lookup."""
    catalog = read_landed(spark, data_dir, "station_catalog")
    stations = materialize(filter_known_cities(map_stations_to_cities(catalog)))
    raw_observations = skip_other_stations(
        read_landed(spark, data_dir, "weather_obs"), stations
    )
    return clean_weather(raw_observations), stations


def bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver bike rows with their fill rate."""
    return with_fill_rate(clean_bikes(read_landed(spark, data_dir, "bike_readings")))


def city_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``bikes`` prefiltered to keep at least all rows of stations ever located in a city."""
    raw_readings = prefilter_city_stations(
        read_landed(spark, data_dir, "bike_readings")
    )
    return with_fill_rate(clean_bikes(raw_readings))


def full_width_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver bike rows, presorted on input for jobs that shuffle every column."""
    return clean_bikes(
        sort_within_chunks(read_landed(spark, data_dir, "bike_readings"), "station_id")
    )


def bikes_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``bikes`` without deduplication.

    This saves a shuffle for operators that already deduplicate by station and timestamp.
    """
    return with_fill_rate(
        filter_valid_bikes(read_landed(spark, data_dir, "bike_readings"))
    )


def city_bikes_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``bikes_with_duplicates`` with the same station prefilter as ``city_bikes``."""
    raw_readings = prefilter_city_stations(
        read_landed(spark, data_dir, "bike_readings")
    )
    return with_fill_rate(filter_valid_bikes(raw_readings))


def street_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of ``air`` and the kerbside site readings, cleaned by the same rules."""
    return air(spark, data_dir).union(
        clean_air(read_landed(spark, data_dir, "street_air"))
    )


def air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver air rows."""
    return clean_air(read_landed(spark, data_dir, "air_snapshots"))


def delivered_files(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return each feed's new, late and redelivered files as unparsed text."""
    return {
        feed: read_landed(spark, data_dir, name)
        for feed, name in schemas.FILE_TABLES.items()
    }
