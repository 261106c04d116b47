"""Queries on the bike feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.bikes import (
    availability,
    rebalancing,
    rollups,
    series,
    shortage,
)
from citylake.operators.bikes.clean import FILL_RATE_COLUMN
from citylake.operators.frames import union_with_labels
from citylake.plans import bikes as jobs
from citylake.plans.lake import Lake
from citylake.queries import inputs
from citylake.sources.landed import read_landed


def bike_snapshot_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten French networks' API responses into Bronze snapshots and return the station rows."""
    networks = read_landed(spark, data_dir, "bike_networks")
    payloads = read_landed(spark, data_dir, "bike_payloads")
    return jobs.collect_snapshots(Lake.scratch(spark), networks, payloads)


def bike_json_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered JSON snapshots into Bronze, clean those that parse, and return Silver."""
    lake = Lake.scratch(spark)
    jobs.load_files(lake, read_landed(spark, data_dir, "bike_files"))
    return lake.silver_bikes.read()


def bike_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed station rows, write them to the Silver table, and return it."""
    return _lake_with_silver(spark, data_dir).silver_bikes.read()


def bike_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and redelivered snapshots into an existing Silver table and return it."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.load_files(lake, read_landed(spark, data_dir, "bike_files"))
    return lake.silver_bikes.read()


def bike_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five Gold bike tables from Silver and return the union of their rows."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)
    row_key = F.coalesce(
        F.col("rank_no").cast("string"), F.col("heure").cast("string"), "ville"
    )
    return union_with_labels(
        "gold_table", {n: lake.gold(n).read() for n in jobs.GOLD_TABLES}
    ).select(
        "gold_table",
        row_key.alias("row_key"),
        "station_id",
        "station_name",
        "ville",
        "heure",
        "rank_no",
        "taux_moyen",
        "bikes_moyen",
        "slots_moyen",
        "nb_snapshots",
        "nb_alertes_vide",
        "nb_alertes_sature",
        "nb_stations",
        "bikes_total",
        "slots_total",
    )


def bike_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of station name, network, town and coordinates."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.build_history(lake)
    return lake.station_history.read()


def bike_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's fill rate and station state (nearly empty, nearly full or normal)."""
    return inputs.bikes(spark, data_dir).select(
        "source_file", "row_no", "station_id", "timestamp", FILL_RATE_COLUMN, "state"
    )


def empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how often they were nearly empty."""
    return availability.empty_stations(inputs.bikes(spark, data_dir))


def full_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how often they were nearly full."""
    return availability.full_stations(inputs.bikes(spark, data_dir))


def station_fill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by mean fill rate."""
    return availability.station_fill_ranking(inputs.bikes(spark, data_dir))


def bike_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean bike availability and fill rate by hour of day."""
    return availability.hourly_profile(inputs.bikes(spark, data_dir))


def city_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bike supply and free docks across towns."""
    return availability.town_imbalance(inputs.bikes(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and critical stations per town by day, by month and overall."""
    return availability.active_stations(inputs.bikes(spark, data_dir))


def bike_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily departures and arrivals per station from the deltas between snapshots."""
    return series.station_flows(_build_station_series(spark, data_dir))


def bike_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour of bike usage per town and day."""
    return series.daily_peaks(_build_station_series(spark, data_dir))


def bike_critical_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous intervals in which a station stayed nearly empty or nearly full."""
    return series.critical_spells(_build_station_series(spark, data_dir))


def bike_shortage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells with bike shortages on a grid of about one kilometre."""
    return shortage.shortage_zones(inputs.bikes(spark, data_dir))


def bike_shortage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's empty stations into connected components linked by walking distance."""
    return shortage.shortage_clusters(inputs.bikes_with_duplicates(spark, data_dir))


def bike_rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each nearly empty station to its network's closest nearly full station, per hour."""
    return rebalancing.find_nearest_donors(
        inputs.bikes_with_duplicates(spark, data_dir)
    )


def bike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly transfers from full to empty stations within a network, shortest trips first."""
    return rebalancing.plan_nightly_transfers(
        inputs.bikes_with_duplicates(spark, data_dir)
    )


def bike_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fill rate and critical station count per city and day."""
    return rollups.bikes_city_daily(inputs.city_bikes(spark, data_dir))


def _build_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_station_series(inputs.bikes_with_duplicates(spark, data_dir))


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    jobs.load_rows(lake, read_landed(spark, data_dir, "bike_readings"))
    return lake
