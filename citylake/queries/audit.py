"""File-level and row-level audit queries across all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators import audit
from citylake.operators.air import clean as air
from citylake.operators.air.levels import air_daily_from_totals, daily_totals
from citylake.operators.bikes import clean as bikes
from citylake.operators.frames import union_with_labels
from citylake.operators.outages import detect_outages
from citylake.operators.weather import clean as weather
from citylake.plans.deliveries import build_inventory
from citylake.plans.lake import Lake
from citylake.plans.refresh import Feeds, land_files, land_history
from citylake.plans.steps import log_file_counts
from citylake.queries import inputs
from citylake.queries.bikes import bike_city_daily
from citylake.queries.weather import weather_city_daily
from citylake.runtime import materialize
from citylake.sources import formats
from citylake.sources.landed import read_landed
from citylake.sources.paths import stored


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's status (cleaned, empty, error or ignored) and log the totals."""
    outcomes_df = materialize(_file_outcomes(spark, data_dir))
    log_file_counts("Delivered files", outcomes_df, by=["feed"])
    return outcomes_df


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history and the delivered files, then list every delivery in Bronze."""
    lake = Lake.scratch(spark)
    land_history(lake, Feeds.landed(spark, data_dir))
    land_files(lake, inputs.delivered_files(spark, data_dir))
    inventory_df = union_with_labels(
        "feed", {feed: build_inventory(lake, feed) for feed in lake.bronze}
    )
    return inventory_df.select("feed", "source_file", "delivery", "row_count", "bytes")


def delivery_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered files by feed and status (cleaned, empty, error or ignored)."""
    return audit.count_by_status(_file_outcomes(spark, data_dir), by=["feed"])


def rejected_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's landed readings by outcome: kept in Silver, or the rejection reason."""
    feeds = {
        "weather": ("weather_obs", weather.check_weather, weather.READING_KEYS),
        "bikes": ("bike_readings", bikes.check_bikes, bikes.READING_IDENTITY),
        "air": ("air_snapshots", air.check_air, air.READING_KEY),
    }
    outcomes = {
        feed: audit.count_row_outcomes(
            validate(read_landed(spark, data_dir, table)), dedup_keys
        )
        for feed, (table, validate, dedup_keys) in feeds.items()
    }
    return audit.outcome_shares(outcomes)


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and date coverage for each layer and city."""
    totals_df = materialize(daily_totals(inputs.air(spark, data_dir)))
    layers = {
        "air_silver": totals_df.withColumnRenamed("readings", "records"),
        "air_gold_daily": air_daily_from_totals(totals_df),
        "weather_city_daily": weather_city_daily(spark, data_dir),
        "bike_city_daily": bike_city_daily(spark, data_dir),
    }
    return audit.city_coverage(layers)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a day per station or sensor, and whether each has ended."""
    station_col, sensor_col = (
        F.col(name).alias("source_id") for name in ("station_id", "sensor_id")
    )
    feeds = {
        "weather": inputs.weather(spark, data_dir).select(station_col, "timestamp"),
        "bikes": inputs.bikes_with_duplicates(spark, data_dir).select(
            station_col, "timestamp"
        ),
        "air": inputs.air(spark, data_dir).select(sensor_col, "timestamp"),
    }
    return detect_outages(union_with_labels("feed", feeds))


def _file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    weather_df = stored(
        formats.parse_weather_files(read_landed(spark, data_dir, "weather_archive"))
    )
    bikes_df = stored(
        formats.parse_bike_files(read_landed(spark, data_dir, "bike_files"))
    )
    air_df = stored(formats.parse_air_files(read_landed(spark, data_dir, "air_files")))
    feeds = {
        "weather": (
            weather_df,
            weather.clean_weather(formats.weather_lines(weather_df)),
        ),
        "bikes": (bikes_df, bikes.clean_bikes(formats.bike_rows(bikes_df))),
        "air": (air_df, air.clean_air(formats.air_documents(air_df))),
    }
    return union_with_labels(
        "feed", {feed: audit.file_outcomes(*dfs) for feed, dfs in feeds.items()}
    )
