"""Queries on the air-quality feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.air import clean, levels, report
from citylake.operators.audit import document_sizes
from citylake.plans import air as jobs
from citylake.plans.lake import Lake
from citylake.plans.verify import verify_gold_air
from citylake.queries import inputs
from citylake.sources.formats import parse_air_files
from citylake.sources.landed import read_landed


def air_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the documents in Bronze, partitioned by day, and return the counts read back per file."""
    lake = Lake.scratch(spark)
    jobs.land_documents(lake, read_landed(spark, data_dir, "air_snapshots"))
    return document_sizes(parse_air_files(jobs.read_bronze_files(lake)))


def air_json_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered JSON files in Bronze, clean the readable ones, and return Silver."""
    lake = Lake.scratch(spark)
    jobs.load_files(lake, read_landed(spark, data_dir, "air_files"))
    return lake.silver_air.read()


def air_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, geolocate, validate and deduplicate the landed documents, and return Silver."""
    return _lake_with_silver(spark, data_dir).silver_air.read()


def air_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold air table of daily means and pollution episodes from Silver, and return it."""
    return _lake_with_gold(spark, data_dir).gold(jobs.GOLD_TABLE).read()


def air_gold_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and redelivered files, and return Gold with a ``refreshed`` flag per city-day."""
    lake = _lake_with_gold(spark, data_dir)
    affected_df = jobs.merge_late_files(lake, read_landed(spark, data_dir, "air_files"))
    gold_df = lake.gold(jobs.GOLD_TABLE).read()
    flagged_df = gold_df.join(
        affected_df.withColumn("refreshed", F.lit(True)), jobs.CITY_DAY, "left"
    )
    return flagged_df.select(
        *gold_df.columns, F.isnotnull("refreshed").alias("refreshed")
    )


def air_gold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into Silver only, and report which Gold city-days are now stale."""
    lake = _lake_with_gold(spark, data_dir)
    jobs.load_files(lake, read_landed(spark, data_dir, "air_files"))
    return verify_gold_air(lake)


def air_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the air-quality report from Gold, and return its summary ranked from worst to best."""
    lake = Lake.scratch(spark)
    lake.gold(jobs.GOLD_TABLE).overwrite(_build_air_daily(spark, data_dir))
    jobs.build_report(lake)
    heading_to_column = {
        heading: name for name, heading in report.SUMMARY_HEADINGS.items()
    }
    return lake.read_report("air/summary").withColumnsRenamed(heading_to_column)


def air_site_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each monitoring site to a city by distance, falling back to its locality name."""
    return clean.match_site_cities(read_landed(spark, data_dir, "air_snapshots"))


def air_reading_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its normalised pollutant, timestamp and validation status."""
    return clean.check_air(read_landed(spark, data_dir, "air_snapshots")).select(
        "source_file",
        "site_no",
        "sensor_no",
        "sensor_id",
        "pollutant",
        "value",
        "unit",
        "timestamp",
        "status",
    )


def pollutant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean, maximum, count and threshold exceedance flag per city and pollutant."""
    return levels.pollutant_daily(inputs.air(spark, data_dir))


def air_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollutant levels by city and hour of day."""
    return levels.hourly_profile(inputs.air(spark, data_dir))


def air_hotspot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by mean level for each pollutant."""
    return levels.rank_hotspot_sites(inputs.air(spark, data_dir))


def air_rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour means per sensor, exposing exceedances that daily city means hide."""
    return levels.rolling_means(inputs.air(spark, data_dir))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate pollutant percentiles per city, by month and overall."""
    return levels.pollutant_percentiles(inputs.air(spark, data_dir))


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city-day by its worst pollutant, as a percentage of that pollutant's threshold."""
    return report.air_quality_index(_build_air_daily(spark, data_dir))


def pollutant_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels and thresholds of four pollutants per city-day, highest level first."""
    return report.pollutant_levels(air_quality_index(spark, data_dir))


def threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five pollutant levels per city-day as a percentage of their thresholds."""
    return report.threshold_profile(_build_air_daily(spark, data_dir))


def pollution_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point per city-day and pollutant, with the marker size scaled by level."""
    return report.map_points(air_quality_index(spark, data_dir))


def pollutant_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each pollutant's daily means, to compare across cities and pollutants."""
    return report.pollutant_zscores(_build_air_daily(spark, data_dir))


def worst_day_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the worst air-quality score for each city."""
    return report.worst_day_per_city(air_quality_index(spark, data_dir))


def aqi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city-days from least to most polluted, flagging pollution episodes."""
    return report.aqi_ranking(air_quality_index(spark, data_dir))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant with the highest mean percentage of its threshold for each city."""
    return report.dominant_pollutant(_build_air_daily(spark, data_dir))


def pollution_episode_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive episode days into runs, with the duration and peak day of each."""
    return report.find_episode_runs(air_quality_index(spark, data_dir))


def _build_air_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.air_daily(inputs.air(spark, data_dir))


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    jobs.load_documents(
        lake, read_landed(spark, data_dir, "air_snapshots"), defer_index=True
    )
    return lake


def _lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = _lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)
    return lake
