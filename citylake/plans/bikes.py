"""Bike-sharing pipeline, from network API responses to Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import COUNTRY
from citylake.operators.bikes import availability
from citylake.operators.bikes.clean import (
    clean_bikes,
    station_day_partition_key,
    with_fill_rate,
)
from citylake.operators.bikes.collect import flatten_stations, select_networks
from citylake.operators.bikes.history import station_history
from citylake.operators.bikes.rollups import bikes_city_daily
from citylake.operators.frames import sort_within_chunks
from citylake.plans.deliveries import FileFeed, cleaning, find_pending_files
from citylake.plans.lake import Lake
from citylake.plans.steps import (
    has_data,
    log_file_counts,
    run_skipping_corrupt_files,
    write_gold,
)
from citylake.sources.formats import bike_rows, format_bike_rows, parse_bike_files
from citylake.sources.table import PartitionSizes, Table

GOLD_TABLES = {
    "taux_par_station": availability.station_fill_ranking,
    "stations_vides": availability.empty_stations,
    "stations_saturees": availability.full_stations,
    "pics_horaires": availability.hourly_profile,
    "desequilibre_ville": availability.town_imbalance,
}

FILE_FEED = FileFeed(
    "bikes",
    parse=parse_bike_files,
    unpack=bike_rows,
    clean=clean_bikes,
    claims=lambda parsed, cleaned: parsed.filter(F.size("stations") > 0),
)


def collect_snapshots(
    lake: Lake, networks: DataFrame, payloads: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Land the stations of a country's networks in Bronze, one file per poll, and return them."""
    stations = flatten_stations(select_networks(networks, country), payloads)
    files = lake.bronze_bikes.land_json_arrays(
        format_bike_rows(stations), ["request_id", "station_no"]
    )
    log_file_counts("Bike collection", files)
    return stations


def load_rows(lake: Lake, rows: DataFrame, presorted: bool = False) -> None:
    """Clean raw station rows and load them into Silver, replacing earlier snapshot versions.

    Set ``presorted`` to skip the sort for rows already ordered by station, such as history rows.
    """
    silver = lake.silver_bikes
    sorted_rows = rows if presorted else sort_within_chunks(rows, "station_id")
    cleaned = clean_and_repartition(sorted_rows, silver, silver.partition_sizes(rows))
    silver.load(cleaned, ["source_file"], retired=rows, in_lots=True)


def clean_and_repartition(
    rows: DataFrame, silver: Table, partition_sizes: PartitionSizes
) -> DataFrame:
    """Run ``clean_bikes``, reusing its single shuffle to repartition for the ``silver`` write."""
    distribution_key = F.coalesce(station_day_partition_key(), F.hash("source_file"))
    return clean_bikes(rows, lot=silver.lots(partition_sizes, distribution_key))


def load_files(lake: Lake, files: DataFrame) -> dict[str, int]:
    """Land JSON snapshots in Bronze, load them into Silver and return file counts by status."""
    return load_bronze(lake, lake.bronze_bikes.land(files))


def load_bronze(
    lake: Lake,
    requested_files: DataFrame | None = None,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Load ``requested_files`` (default: all pending) from Bronze into Silver.

    A snapshot with at least one station replaces its previous version, even if it has no valid
    rows. Unreadable or empty snapshots leave Silver unchanged. Raw ``history`` rows are loaded in
    the same write, unless those files supersede them.
    """
    requested_files = (
        find_pending_files(lake, "bikes")
        if requested_files is None
        else requested_files
    )
    with cleaning(lake, FILE_FEED, requested_files, history) as delivery:
        delete_keys = delivery.claimed.select("source_file")
        if history is not None:
            delete_keys = delete_keys.union(history.select("source_file").distinct())
        lake.silver_bikes.upsert(delivery.rows, FILE_FEED.keys, retired=delete_keys)
    return delivery.counts


def build_gold(lake: Lake, allow_empty: bool = False) -> dict[str, str]:
    """Overwrite the five Gold bike tables.

    If Silver has no data, logs a warning and skips the write unless ``allow_empty`` is set.
    Returns the corrupt Silver files that were skipped, with their errors.
    """

    def build(table: Table) -> None:
        silver = table.read()
        if allow_empty or has_data(silver, "Silver bike"):
            write_gold(lake, with_fill_rate(silver), GOLD_TABLES)

    return run_skipping_corrupt_files(lake, "gold_bikes", lake.silver_bikes, build)


def build_daily(lake: Lake) -> dict[str, str]:
    """Overwrite the cross-feed table's city-day bike aggregates; return skipped corrupt files."""

    def build(silver: Table) -> None:
        lake.daily_bikes.overwrite(
            bikes_city_daily(with_fill_rate(silver.read()), lake.cities)
        )

    return run_skipping_corrupt_files(lake, "daily_bikes", lake.silver_bikes, build)


def build_history(lake: Lake) -> None:
    """Rebuild the change history of each station's name, network, town and position from Silver."""
    lake.station_history.overwrite(station_history(lake.silver_bikes.read()))
