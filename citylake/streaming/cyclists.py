"""Cyclist alerts built by joining the air-quality and bike streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylake.domain import EPISODE_THRESHOLDS
from citylake.functions.numbers import decimal_sum, mean_from_sum, sum_columns
from citylake.functions.times import HOUR, floor_time
from citylake.operators.air.clean import clean_air
from citylake.operators.bikes.clean import clean_bikes
from citylake.operators.bikes.rollups import (
    filter_city_readings,
    prefilter_city_stations,
)
from citylake.operators.frames import union_with_labels, filter_not_null
from citylake.plans.lake import Lake
from citylake.runtime import run_concurrently
from citylake.sources.table import Table
from citylake.streaming.sinks import merge_batch, live_table, start

_CITY_HOUR_KEYS = ["city", "hour_start"]


def stream_cyclist_alerts(
    lake: Lake,
    documents: DataFrame,
    bike_rows: DataFrame,
    continuous: bool = False,
    threshold: float = EPISODE_THRESHOLDS["pm25"],
) -> StreamingQuery:
    """Update the alerts when either feed has new data, regardless of the lag between them.

    A stream-stream join cannot retract an alert when late readings lower an hourly mean. Instead,
    each feed is merged into an hourly table, and the join is recomputed for changed partitions.
    """
    pm25_table = _hourly_table(
        lake, "hourly_pm25", "total decimal(38, 18), readings bigint"
    )
    bikes_table = _hourly_table(
        lake, "hourly_bikes", "station_id string, max_bikes bigint"
    )
    alerts_table = _alerts_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        air_df = clean_air(batch_df.filter(F.col("feed") == "air"), lake.air_rules)
        raw_bikes_df = prefilter_city_stations(
            batch_df.filter(F.col("feed") == "bikes"), lake.cities
        )
        bikes_df = filter_city_readings(clean_bikes(raw_bikes_df), lake.cities)
        merge_tasks = [
            lambda: merge_batch(
                pm25_table, _pm25_hourly(air_df), _merge_pm25_totals, batch_id
            ),
            lambda: merge_batch(
                bikes_table,
                _bike_availability_readings(bikes_df),
                _max_bikes_per_station_hour,
                batch_id,
            ),
        ]
        affected_partitions = set.union(*run_concurrently(lake.spark, merge_tasks))
        high_pm25_df = (
            pm25_table.read_partitions(affected_partitions)
            .withColumn("avg_pm25", mean_from_sum("total", "readings"))
            .filter(F.col("avg_pm25") > threshold)
        )
        alerts_df = bikes_table.read_partitions(affected_partitions).join(
            high_pm25_df, _CITY_HOUR_KEYS
        )
        if batch_id == 0:
            alerts_table.overwrite(alerts_df)
        elif affected_partitions:
            alerts_table.finish_interrupted_update()
            alerts_table.replace_partitions(affected_partitions, alerts_df)

    feeds_df = union_with_labels("feed", {"air": documents, "bikes": bike_rows})
    return start(lake, "cyclist_alerts", feeds_df, write_batch, continuous)


def cyclist_alerts(lake: Lake) -> DataFrame:
    """Return one row per station and hour with bikes available and high PM2.5 in the city."""
    return _alerts_table(lake).read()


def _alerts_table(lake: Lake) -> Table:
    columns = "station_id string, avg_pm25 double, max_bikes bigint"
    return _hourly_table(lake, "cyclist_alerts", columns)


def _hourly_table(lake: Lake, name: str, columns: str) -> Table:
    schema = f"city string, hour_start timestamp, {columns}"
    return live_table(lake, name, schema, "hour_start", _CITY_HOUR_KEYS)


def _pm25_hourly(air_df: DataFrame) -> DataFrame:
    return (
        air_df.filter(F.col("pollutant") == "pm25")
        .groupBy("city", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(decimal_sum(F.col("value")).alias("total"), F.count("*").alias("readings"))
    )


def _merge_pm25_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy(_CITY_HOUR_KEYS).agg(*sum_columns("total", "readings"))


def _bike_availability_readings(bikes_df: DataFrame) -> DataFrame:
    readings = filter_not_null(bikes_df, "station_id").filter(
        F.col("bikes_available") > 0
    )
    return readings.withColumns(
        {
            "hour_start": floor_time("timestamp", HOUR),
            "max_bikes": F.col("bikes_available"),
        }
    )


def _max_bikes_per_station_hour(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_CITY_HOUR_KEYS, "station_id").agg(
        F.max("max_bikes").alias("max_bikes")
    )
