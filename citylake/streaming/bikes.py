"""Streaming jobs for bike snapshots. A snapshot must not be split across micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylake.functions.numbers import SCALE_THOUSANDTHS, to_fixed_point, sum_columns
from citylake.functions.times import HOUR, MINUTE, add_seconds, floor_time
from citylake.operators.bikes.clean import (
    EMPTY,
    FULL,
    NORMAL,
    FILL_RATE_COLUMN,
    clean_bikes,
    with_fill_rate,
)
from citylake.operators.frames import filter_not_null
from citylake.operators.runs import merge_intervals
from citylake.plans import bikes
from citylake.plans.lake import Lake
from citylake.sources.table import Partition, Table
from citylake.streaming.sinks import (
    merge_batch,
    live_table,
    get_partitions_since,
    start,
    start_bronze_load_stream,
)

STATUS_BUCKETS = 16
ALERT_GAP_SECONDS = 2 * HOUR

_STATUS_COUNT_COLUMNS = ("nb_snapshots", "nb_alertes_vide", "nb_alertes_sature")
_WINDOW_TOTAL_COLUMNS = (
    "readings",
    "empty_readings",
    "full_readings",
    "rate_thousandths",
)


def stream_silver(
    lake: Lake, continuous: bool = False, files_per_batch: int | None = None
) -> StreamingQuery:
    """Clean new Bronze snapshot files and load them into Silver, skipping invalid files."""
    files_df = lake.bronze_bikes.stream(files_per_batch)
    return start_bronze_load_stream(
        lake, "bike_silver", files_df, bikes.load_bronze, continuous
    )


def stream_station_status(
    lake: Lake, rows: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Maintain each station's latest reading and its running counts of empty and full readings."""
    table = _status_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_cols = dict(zip(_STATUS_COUNT_COLUMNS, _state_counts()))
        readings_df = _clean_with_fill_rate(batch_df, "station_id").withColumnRenamed(
            "timestamp", "last_seen"
        )
        merge_batch(
            table, readings_df.withColumns(count_cols), _latest_status, batch_id
        )

    return start(lake, "station_status", rows, write_batch, continuous)


def station_status(lake: Lake) -> DataFrame:
    """Read the table maintained by ``stream_station_status``."""
    return _status_table(lake).read().drop("source_file")


def stream_town_windows(
    lake: Lake, rows: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Aggregate each town's availability over one-hour windows that slide every 15 minutes."""
    table = _windows_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = [
            *_state_counts(),
            to_fixed_point(FILL_RATE_COLUMN, SCALE_THOUSANDTHS),
        ]
        quarter_hour_df = (
            _clean_with_fill_rate(batch_df, "ville")
            .groupBy("ville", floor_time("timestamp", 15 * MINUTE).alias("quarter"))
            .agg(
                *[
                    F.sum(metric).alias(name)
                    for name, metric in zip(_WINDOW_TOTAL_COLUMNS, metrics)
                ]
            )
        )
        window = F.window("quarter", "1 hour", "15 minutes")
        merge_batch(
            table,
            quarter_hour_df.withColumn("window_start", window.start),
            _window_totals,
            batch_id,
        )

    return start(lake, "town_windows", rows, write_batch, continuous)


def town_windows(lake: Lake) -> DataFrame:
    """Read the windows maintained by ``stream_town_windows`` and add their mean fill rate."""
    mean_fill_rate = F.col("rate_thousandths") / (F.col("readings") * SCALE_THOUSANDTHS)
    return (
        _windows_table(lake)
        .read()
        .withColumn("taux_moyen", mean_fill_rate)
        .drop("rate_thousandths")
    )


def stream_critical_alerts(
    lake: Lake, rows: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Sessionize empty and full readings into alerts by station and state, with a 2-hour max gap.

    A reading can only extend an alert that ends after it or within the gap before it. The table is
    partitioned by alert end time, so a batch of current readings scans only the latest partitions.
    Even for late readings, only partitions with an alert within the gap are rewritten.
    """
    table = _alerts_table(lake)

    def find_affected_partitions(intervals_df: DataFrame) -> list[Partition]:
        earliest_end = add_seconds(F.min("start_time"), -ALERT_GAP_SECONDS)
        recent_partitions = get_partitions_since(
            table, intervals_df.agg(earliest_end.alias("end_time"))
        )
        alerts_df = table.read_partitions(recent_partitions)
        max_gap = ALERT_GAP_SECONDS
        join_conditions = [
            *[alerts_df[key] == intervals_df[key] for key in ("station_id", "state")],
            alerts_df["start_time"] <= add_seconds(intervals_df["end_time"], max_gap),
            intervals_df["start_time"] <= add_seconds(alerts_df["end_time"], max_gap),
        ]
        return list(
            table.partition_sizes(
                alerts_df.join(intervals_df, join_conditions, "left_semi")
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in one gap-sized time bucket share an alert, so pre-aggregate before sorting.
        intervals_df = (
            _clean_with_fill_rate(batch_df, "station_id")
            .filter(F.col("state") != NORMAL)
            .groupBy("station_id", "state", floor_time("timestamp", ALERT_GAP_SECONDS))
            .agg(
                F.min("timestamp").alias("start_time"),
                F.max("timestamp").alias("end_time"),
                F.count("*").alias("readings"),
            )
        )
        merge_batch(
            table, intervals_df, _merge_alerts, batch_id, find_affected_partitions
        )

    return start(lake, "critical_alerts", rows, write_batch, continuous)


def critical_alerts(lake: Lake) -> DataFrame:
    """Read the alerts maintained by ``stream_critical_alerts``, including ongoing ones."""
    return _alerts_table(lake).read()


def _clean_with_fill_rate(batch_df: DataFrame, key: str) -> DataFrame:
    return filter_not_null(with_fill_rate(clean_bikes(batch_df)), key, "timestamp")


def _state_counts() -> list[Column]:
    """Return the per-row increments for the total, empty and full reading counts."""
    return [
        F.lit(1),
        (F.col("state") == EMPTY).cast("int"),
        (F.col("state") == FULL).cast("int"),
    ]


def _status_table(lake: Lake) -> Table:
    schema = """
        station_id string, last_seen timestamp, source_file string, station_name string,
        ville string, bikes_available bigint, free_slots bigint, state string,
        nb_snapshots bigint, nb_alertes_vide bigint, nb_alertes_sature bigint"""
    derived_cols = {"bucket": f"pmod(xxhash64(station_id), {STATUS_BUCKETS})"}
    layout = {
        "partition_by": ["bucket"],
        "derived": derived_cols,
        "sort_by": ["station_id"],
    }
    return lake.table("live/station_status", schema, **layout)


def _latest_status(statuses_df: DataFrame) -> DataFrame:
    detail_cols = "station_name", "ville", "bikes_available", "free_slots", "state"
    reading = F.struct("last_seen", "source_file", *detail_cols)
    newest_first = F.struct(F.negative(F.unix_micros("last_seen")), "source_file")
    return (
        statuses_df.groupBy("station_id")
        .agg(
            F.min_by(reading, newest_first).alias("latest"),
            *sum_columns(*_STATUS_COUNT_COLUMNS),
        )
        .select("station_id", "latest.*", *_STATUS_COUNT_COLUMNS)
    )


def _windows_table(lake: Lake) -> Table:
    schema = """
        ville string, window_start timestamp, readings bigint, empty_readings bigint,
        full_readings bigint, rate_thousandths bigint"""
    return live_table(
        lake, "town_windows", schema, "window_start", ["ville", "window_start"]
    )


def _window_totals(windows_df: DataFrame) -> DataFrame:
    return windows_df.groupBy("ville", "window_start").agg(
        *sum_columns(*_WINDOW_TOTAL_COLUMNS)
    )


def _alerts_table(lake: Lake) -> Table:
    schema = """
        station_id string, state string, start_time timestamp, end_time timestamp,
        readings bigint"""
    return live_table(
        lake, "critical_alerts", schema, "end_time", ["station_id", "start_time"]
    )


def _merge_alerts(intervals_df: DataFrame) -> DataFrame:
    return merge_intervals(
        intervals_df,
        ["station_id", "state"],
        ALERT_GAP_SECONDS,
        *sum_columns("readings"),
    )
