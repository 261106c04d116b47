"""Station catalog operators: list the archive files to fetch and map stations to cities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.domain import CITIES, COUNTRY, City
from citylake.functions.text import zero_pad
from citylake.operators.cities import assign_nearest_city
from citylake.operators.dedup import keep_first
from citylake.operators.frames import filter_not_null

MAX_BROADCAST_STATIONS = 500_000


def select_country_stations(catalog: DataFrame, country: str = COUNTRY) -> DataFrame:
    """The distinct ``station_file_id`` values, such as ``071490-99999``, of a country."""
    return (
        filter_not_null(catalog, "usaf", "wban")
        .filter(F.trim("ctry") == country)
        .select(_station_code("-").alias("station_file_id"))
        .distinct()
    )


def build_fetch_manifest(
    stations: DataFrame, years: Sequence[int], landed_files: DataFrame
) -> DataFrame:
    """Return one row per station and year, with its ``source_file`` and an ``is_landed`` flag."""
    file_stem = F.replace("station_file_id", F.lit("-"))
    expected_files = stations.withColumn(
        "year", F.explode(F.lit(list(years)))
    ).withColumn("source_file", F.format_string("%d/%s.csv", "year", file_stem))
    existing_files = (
        landed_files.select("source_file")
        .distinct()
        .withColumn("is_landed", F.lit(True))
    )
    return expected_files.join(existing_files, "source_file", "left").select(
        *expected_files.columns, F.isnotnull("is_landed").alias("is_landed")
    )


def map_stations_to_cities(
    catalog: DataFrame, cities: Sequence[City] = CITIES
) -> DataFrame:
    """Map each station to its nearest city, keeping the closest match if it has several entries."""
    stations = filter_not_null(catalog, "usaf", "wban").withColumn(
        "station_id", _station_code("")
    )
    city_priority = F.array_position(
        F.lit([city.name for city in cities]), F.col("city")
    )
    closest_matches = keep_first(
        assign_nearest_city(stations, cities),
        ["station_id"],
        [F.asc_nulls_last("distance_km"), city_priority],
    )
    return closest_matches.select("station_id", "city", "distance_km")


def skip_other_stations(
    lines: DataFrame, stations: DataFrame, max_stations: int = MAX_BROADCAST_STATIONS
) -> DataFrame:
    """Pre-filter raw lines to ``stations`` to avoid parsing and shuffling rows a later join drops.

    This uses a broadcast semi-join on the station IDs. If there are more than ``max_stations``,
    the lines are returned unchanged and the downstream join filters them instead.
    """
    station_ids = stations.select(F.col("station_id").alias("station"))
    if station_ids.count() > max_stations:
        return lines
    return lines.join(F.broadcast(station_ids), "station", "left_semi")


def _station_code(separator: str) -> Column:
    return F.concat_ws(separator, zero_pad("usaf", 6), zero_pad("wban", 5))
