"""Test that streams converge to the batch result regardless of file order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from citylake import schemas
from citylake.operators.air.levels import windowed_air_daily
from citylake.plans.air import GOLD_TABLE
from citylake.plans.lake import Lake
from citylake.queries import streams_sql
from citylake.sources.landed import stream_landed
from citylake.streaming import air, bikes, cyclists
from tests.helpers import (
    air_document,
    arrow_table,
    assert_same_table,
    bike_row,
    create_df,
    with_row_numbers,
    run_sql,
    sensor,
    air_site,
    utc,
    values,
    write_landed,
)
from tests.odd_tables import generate_edge_case_tables

NUM_DELIVERIES = 3

# Stream name -> (job, source tables, function that reads the result).
STREAMS = {
    "bike_silver": (bikes.stream_silver, [], lambda lake: lake.silver_bikes.read()),
    "air_silver": (
        air.stream_silver,
        ["air_snapshots"],
        lambda lake: lake.silver_air.read(),
    ),
    "air_daily": (
        air.stream_daily,
        ["air_snapshots"],
        lambda lake: lake.gold(GOLD_TABLE).read(),
    ),
    "air_distinct_readings": (
        air.stream_distinct_readings,
        ["air_snapshots"],
        air.distinct_readings,
    ),
    "bike_station_status": (
        bikes.stream_station_status,
        ["bike_readings"],
        bikes.station_status,
    ),
    "bike_city_windows": (
        bikes.stream_town_windows,
        ["bike_readings"],
        bikes.town_windows,
    ),
    "bike_critical_alerts": (
        bikes.stream_critical_alerts,
        ["bike_readings"],
        bikes.critical_alerts,
    ),
    "cyclist_alerts": (
        cyclists.stream_cyclist_alerts,
        ["air_snapshots", "bike_readings"],
        cyclists.cyclist_alerts,
    ),
}


def write_to_inbox(inbox, table: str, rows: list) -> None:
    table_dir = inbox / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        arrow_table(schemas.LANDED.get(table, schemas.SILVER_AIR), rows),
        table_dir / file_name,
    )


def fail_once_per_batch(original_foreach_batch):
    """Wrap ``foreachBatch`` so each micro-batch fails after its first write, forcing a replay."""
    completed_batches = set()

    def foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            context = batch_df.sparkSession.sparkContext
            batch_key = context.getLocalProperty("sql.streaming.queryId"), batch_id
            if batch_key not in completed_batches:
                completed_batches.add(batch_key)
                raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    return foreach_batch


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run each stream with files split randomly across deliveries and every micro-batch replayed.

    Return the path of the full input dataset and a future for each stream's output table.
    """
    tables = generate_edge_case_tables(seed=2)

    def get_delivery_rows(table: str, delivery: int) -> list:
        rows = arrow_table(schemas.LANDED[table], tables[table]).to_pylist()
        return [
            r
            for r in rows
            if random.Random(r["source_file"]).randrange(NUM_DELIVERIES) == delivery
        ]

    def run_stream(inbox, job, source_tables, read_result):
        lake = Lake(spark, str(inbox / "lake"))
        for delivery in range(NUM_DELIVERIES):
            if not source_tables:
                lake.bronze_bikes.land(
                    create_df(
                        spark, "bike_files", get_delivery_rows("bike_files", delivery)
                    )
                )
            for table in source_tables:
                write_to_inbox(inbox, table, get_delivery_rows(table, delivery))
            sources = [
                stream_landed(spark, str(inbox), table) for table in source_tables
            ]
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(lake, *sources).awaitTermination()
            job(lake, *sources).awaitTermination()
        return read_result(lake).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            fail_once_per_batch(DataStreamWriter.foreachBatch),
        )
        futures = {
            n: pool.submit(run_stream, tmp_path_factory.mktemp(n), *STREAMS[n])
            for n in STREAMS
        }
    return write_landed(tmp_path_factory.mktemp("whole"), tables), futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts_and_replays(outcomes, name):
    data_dir, futures = outcomes
    assert_same_table(
        futures[name].result(),
        run_sql(data_dir, getattr(streams_sql, f"STREAM_{name.upper()}")),
    )


@pytest.mark.parametrize("live_hours", [24, 1])
def test_late_readings_spanning_days_merge_two_alerts(spark, tmp_path, live_hours):
    lake = Lake(spark, str(tmp_path / "lake"), live_hours=live_hours)

    def ingest_empty_station_readings(*times):
        write_to_inbox(
            tmp_path,
            "bike_readings",
            with_row_numbers([bike_row("a", f"2025-01-{t}-00-00Z", 0) for t in times]),
        )
        stream_df = stream_landed(spark, str(tmp_path), "bike_readings")
        bikes.stream_critical_alerts(lake, stream_df).awaitTermination()
        return values(bikes.critical_alerts(lake), "start_time", "end_time", "readings")

    assert len(ingest_empty_station_readings("15T22", "19T00")) == 2
    gap_times = [
        f"{day}T{hour:02d}" for day in (16, 17, 18) for hour in range(0, 24, 2)
    ]
    assert ingest_empty_station_readings(*gap_times) == [
        (utc("2025-01-15 22:00"), utc("2025-01-19"), 38)
    ]


def test_cyclist_alert_waits_for_lagging_source_and_can_be_retracted(
    spark, lake, tmp_path
):
    def ingest_and_read_alerts(air_documents, bike_rows):
        rows_by_table = {
            "air_snapshots": air_documents,
            "bike_readings": with_row_numbers(bike_rows),
        }
        for table, rows in rows_by_table.items():
            write_to_inbox(tmp_path, table, rows)
        sources = [
            stream_landed(spark, str(tmp_path), table) for table in rows_by_table
        ]
        cyclists.stream_cyclist_alerts(lake, *sources).awaitTermination()
        return values(cyclists.cyclist_alerts(lake), "station_id", "avg_pm25")

    assert (
        ingest_and_read_alerts(
            [air_document(air_site(sensor("20")), name="1.json")], []
        )
        == []
    )
    assert ingest_and_read_alerts([], [bike_row("a")]) == [("a", 20)]
    assert (
        ingest_and_read_alerts(
            [air_document(air_site(sensor("10")), name="2.json")], []
        )
        == []
    )


def test_continuous_stream_runs_until_stopped(lake):
    query = bikes.stream_silver(lake, continuous=True)
    try:
        assert not query.awaitTermination(2)
    finally:
        query.stop()


def test_watermark_closes_daily_window_and_drops_late_readings(spark, tmp_path):
    def make_reading(time: str, value: float) -> dict:
        return {
            "city": "paris",
            "pollutant": "pm25",
            "timestamp": utc(time),
            "value": value,
        }

    write_to_inbox(
        tmp_path,
        "air",
        [make_reading("2025-01-16 00:00", 10), make_reading("2025-01-17 01:00", 1)],
    )
    stream_df = spark.readStream.schema(schemas.SILVER_AIR).parquet(
        str(tmp_path / "air.parquet")
    )
    writer = (
        windowed_air_daily(stream_df)
        .writeStream.format("memory")
        .queryName("closed_days")
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        query.processAllAvailable()
        for time, value in (
            ("2025-01-16 23:59", 30),
            ("2025-01-17 03:00", 1),
            ("2025-01-16 12:00", 900),
        ):
            write_to_inbox(tmp_path, "air", [make_reading(time, value)])
            query.processAllAvailable()
    finally:
        query.stop()
    closed_windows = values(
        spark.table("closed_days"), "date", "avg_pm25", "pollution_episode_flag"
    )
    assert closed_windows == [(date(2025, 1, 16), 20, True)]
