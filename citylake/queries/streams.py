"""Queries that run a stream over all currently landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.plans.air import GOLD_TABLE, build_gold, merge_late_files
from citylake.plans.lake import Lake
from citylake.sources.landed import read_landed, stream_landed
from citylake.streaming import air, bikes, cyclists


def stream_bike_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each snapshot file as it arrives in Bronze and write it to Silver."""
    lake = Lake.scratch(spark)
    lake.bronze_bikes.land(read_landed(spark, data_dir, "bike_files"))
    bikes.stream_silver(lake).awaitTermination()
    return lake.silver_bikes.read()


def stream_air_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each air-quality document as it arrives and write it to Silver."""
    lake = Lake.scratch(spark)
    air.stream_silver(lake, _stream_air_documents(spark, data_dir)).awaitTermination()
    return lake.silver_air.read()


def stream_air_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream air documents into Silver and list city-days with readings in other date partitions.

    Incremental updates use this index to find the additional partitions they need to read.
    """
    lake = Lake.scratch(spark)
    air.stream_silver(lake, _stream_air_documents(spark, data_dir)).awaitTermination()
    days_late = F.date_diff("bronze_date", "date").alias("days_late")
    return lake.air_other_days.read().select("city", "date", "bronze_date", days_late)


def stream_air_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Gold air table and its episode flags as documents arrive."""
    lake = Lake.scratch(spark)
    air.stream_daily(lake, _stream_air_documents(spark, data_dir)).awaitTermination()
    return lake.gold(GOLD_TABLE).read()


def stream_air_daily_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the air documents into Gold, merge the late and corrected files, and rebuild Gold.

    Silver contains only the merged files, so the rebuild must also include the streamed ones.
    """
    lake = Lake.scratch(spark)
    air.stream_daily(lake, _stream_air_documents(spark, data_dir)).awaitTermination()
    merge_late_files(lake, read_landed(spark, data_dir, "air_files"))
    build_gold(lake)
    return lake.gold(GOLD_TABLE).read()


def stream_air_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate air readings that are redelivered in successive snapshots."""
    lake = Lake.scratch(spark)
    air.stream_distinct_readings(
        lake, _stream_air_documents(spark, data_dir)
    ).awaitTermination()
    return air.distinct_readings(lake)


def stream_bike_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest state and its running counts of empty and full alerts."""
    lake = Lake.scratch(spark)
    bikes.stream_station_status(
        lake, _stream_bike_rows(spark, data_dir)
    ).awaitTermination()
    return bikes.station_status(lake)


def stream_bike_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each town's bike availability over one-hour windows sliding every 15 minutes."""
    lake = Lake.scratch(spark)
    bikes.stream_town_windows(
        lake, _stream_bike_rows(spark, data_dir)
    ).awaitTermination()
    return bikes.town_windows(lake)


def stream_bike_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each period in which a station is repeatedly empty or full."""
    lake = Lake.scratch(spark)
    bikes.stream_critical_alerts(
        lake, _stream_bike_rows(spark, data_dir)
    ).awaitTermination()
    return bikes.critical_alerts(lake)


def stream_cyclist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the air and bike streams to emit cyclist alerts during PM2.5 peaks."""
    lake = Lake.scratch(spark)
    input_streams = _stream_air_documents(spark, data_dir), _stream_bike_rows(
        spark, data_dir
    )
    cyclists.stream_cyclist_alerts(lake, *input_streams).awaitTermination()
    return cyclists.cyclist_alerts(lake)


def _stream_air_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_landed(spark, data_dir, "air_snapshots")


def _stream_bike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_landed(spark, data_dir, "bike_readings")
