"""Daily and hourly bike aggregates per city, used in joins with the other feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import CITIES, UNKNOWN_CITY, City
from citylake.functions.numbers import SCALE_THOUSANDTHS, fixed_point_mean
from citylake.functions.times import HOUR, floor_time, utc_date
from citylake.operators.bikes.clean import NORMAL, FILL_RATE_COLUMN
from citylake.operators.bikes.series import build_station_series
from citylake.operators.cities import assign_city, filter_known_cities
from citylake.operators.frames import filter_not_null
from citylake.runtime import is_broadcast_enabled

MAX_SKIPPED_STATIONS = 500_000


def prefilter_city_stations(
    raw_df: DataFrame,
    cities: Sequence[City] = CITIES,
    max_skipped: int = MAX_SKIPPED_STATIONS,
) -> DataFrame:
    """Drop raw rows that cannot affect any city aggregate, to avoid parsing and shuffling them.

    A station is dropped only if none of its rows is in a city, because a row outside a city can
    still win deduplication or start a step. Finding these stations scans four columns, and their
    hashes are broadcast. Stations beyond ``max_skipped``, or all of them if broadcast joins are
    disabled, are kept here and filtered out later by the rollups.
    """
    spark = raw_df.sparkSession
    station_hash = F.xxhash64("station_id")
    if not is_broadcast_enabled(spark):
        return raw_df
    outside_stations_df = (
        assign_city(raw_df, "ville", cities)
        .groupBy(station_hash.alias("_station"))
        .agg(F.bool_and(F.col("city") == UNKNOWN_CITY).alias("_outside"))
        .filter("_outside")
        .select("_station")
    )
    skipped_hashes = outside_stations_df.limit(max_skipped).toArrow()
    if not skipped_hashes.num_rows:
        return raw_df
    skipped_df = F.broadcast(spark.createDataFrame(skipped_hashes))
    return raw_df.join(skipped_df, station_hash == F.col("_station"), "left_anti")


def filter_city_readings(
    readings_df: DataFrame, cities: Sequence[City] = CITIES
) -> DataFrame:
    """Return timestamped readings matched to a ``city`` by coordinates, or else by town name."""
    return filter_known_cities(
        assign_city(filter_not_null(readings_df, "timestamp"), "ville", cities)
    )


def bikes_city_daily(
    readings_df: DataFrame, cities: Sequence[City] = CITIES
) -> DataFrame:
    """Compute the mean fill rate and count of ever empty or full stations per city and UTC day."""
    critical_station_id = F.when(F.col("state") != NORMAL, F.col("station_id"))
    return (
        filter_city_readings(readings_df, cities)
        .groupBy(utc_date("timestamp").alias("date"), "city")
        .agg(
            fixed_point_mean(FILL_RATE_COLUMN, SCALE_THOUSANDTHS).alias(
                "avg_usage_pressure"
            ),
            F.count_distinct(critical_station_id).alias("critical_stations_count"),
        )
    )


def bikes_city_hourly(
    readings_df: DataFrame, cities: Sequence[City] = CITIES
) -> DataFrame:
    """Compute the mean fill rate per city and UTC hour."""
    return (
        filter_city_readings(readings_df, cities)
        .groupBy("city", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            fixed_point_mean(FILL_RATE_COLUMN, SCALE_THOUSANDTHS).alias(
                "avg_usage_pressure"
            )
        )
    )


def moves_city_hourly(
    readings_df: DataFrame, cities: Sequence[City] = CITIES
) -> DataFrame:
    """Sum bikes moved and observed station time by the city and UTC hour in which a step ends."""
    # Assign the city first so the coordinate and town columns are pruned before the shuffle.
    series_df = build_station_series(assign_city(readings_df, "ville", cities))
    return (
        filter_known_cities(filter_not_null(series_df, "step_seconds"))
        .groupBy("city", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.sum(F.abs("change")).alias("bikes_moved"),
            F.sum("step_seconds").alias("observed_seconds"),
        )
    )
