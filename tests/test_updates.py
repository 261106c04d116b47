"""Test that updates are incremental and lose no data. All files, valid or corrupt, are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from citylake import schemas
from citylake.plans import air, bikes, weather
from citylake.sources.landed import stream_landed
from citylake.sources.table import NoDataError, Table
from citylake.streaming import air as air_streams
from citylake.streaming import bikes as bike_streams
from tests.helpers import (
    air_document,
    bike_row,
    create_df,
    with_row_numbers,
    sensor,
    air_site,
    values,
)
from tests.test_jobs import stop
from tests.test_streams import write_to_inbox

SNAPSHOT_FILE = bike_row()["source_file"]


def make_snapshot_df(spark, bike_count: int, file_name: str = SNAPSHOT_FILE):
    return create_df(
        spark, "bike_files", [(file_name, json.dumps([bike_row(bikes=bike_count)]))]
    )


def make_air_document(
    value: int, name: str, day: str = "2025-01-16", filed: str | None = None
) -> dict:
    """Build an air document with one reading on ``day``, including its raw JSON file content.

    ``filed`` is the date of the source directory and defaults to ``day``.
    """
    site = air_site(sensor(str(value), time=f"{day}T10:00:00Z"))
    document = air_document(site, day=filed or day, name=f"{name}.json")
    return {**document, "content": json.dumps({"results": document["results"]})}


def list_data_files(table: Table, pattern: str = "**/*.parquet") -> set[Path]:
    return set(Path(table.path).glob(pattern))


def corrupt_data_file(
    table: Table, partition_value: str, keep_bytes: int = 100
) -> Path:
    (file,) = list_data_files(table, f"**/*={partition_value}/*.parquet")
    file.write_bytes(file.read_bytes()[:keep_bytes])
    return file


def read_gold_pm25_means(lake) -> list:
    return values(lake.gold(air.GOLD_TABLE).read(), "avg_pm25")


def test_load_parses_only_new_files_and_resumes_after_interruption(
    spark, lake, monkeypatch
):
    lake.bronze_bikes.land(
        make_snapshot_df(spark, 1).union(make_snapshot_df(spark, 2, "undated.json"))
    )
    assert [bikes.load_bronze(lake) for _ in range(2)] == [{"cleaned": 2}, {}]
    lake.bronze_bikes.land(make_snapshot_df(spark, 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", stop)
        bikes.load_bronze(lake)
    assert bikes.load_bronze(lake) == {"cleaned": 1}
    assert values(lake.silver_bikes.read(), "bikes_available") == [2, 3]
    partition_dir = Path(lake.bronze_bikes.path, "date=2025-01-16")
    assert sorted(path.name for path in partition_dir.iterdir()) == [
        SNAPSHOT_FILE,
        f"{SNAPSHOT_FILE}@2",
    ]


def test_file_without_content_counts_as_error(spark, lake):
    files_df = create_df(
        spark, "weather_archive", [("2024/a.csv", None), ("2024/b.csv", "")]
    )
    assert weather.load_files(lake, files_df) == {"error": 2}
    skipped_df = lake.skipped_files("weather").read()
    assert values(skipped_df, "source_file") == values(files_df, "source_file")


def test_merging_year_late_reading_does_not_scan_intermediate_partitions(spark, lake):
    days = ["2024-01-16", "2024-07-01", "2025-01-16"]
    air.load_documents(
        lake,
        create_df(
            spark, "air_snapshots", [make_air_document(10, "a", day) for day in days]
        ),
    )
    air.build_gold(lake)
    corrupt_data_file(lake.silver_air, days[1])
    files_before = list_data_files(lake.silver_air)
    late_documents = [
        make_air_document(30, "b", days[0], filed=days[2]),
        make_air_document(50, "c", days[2]),
    ]
    air.merge_late_files(lake, create_df(spark, "air_files", late_documents))
    assert read_gold_pm25_means(lake) == [
        10,
        20,
        30,
    ] and files_before < list_data_files(lake.silver_air)


def test_daily_stream_and_batch_merges_preserve_each_others_readings(
    spark, lake, tmp_path
):
    air.load_documents(
        lake, create_df(spark, "air_snapshots", [make_air_document(100, "a")])
    )
    air.build_gold(lake)
    for documents in ([make_air_document(2, "b")], [make_air_document(100, "a")]):
        write_to_inbox(tmp_path, "air_snapshots", documents)
        stream_df = stream_landed(spark, str(tmp_path), "air_snapshots")
        air_streams.stream_daily(lake, stream_df).awaitTermination()
        assert read_gold_pm25_means(lake) == [51]
    air.merge_late_files(
        lake, create_df(spark, "air_files", [make_air_document(3, "c")])
    )
    assert read_gold_pm25_means(lake) == [35]


def test_daily_stream_rejects_gold_without_silver_source_data(spark, lake, tmp_path):
    gold_row = (date(2025, 1, 16), "paris", 100.0)
    lake.gold(air.GOLD_TABLE).overwrite(create_df(spark, schemas.AIR_DAILY, [gold_row]))
    with pytest.raises(NoDataError, match="not in Silver"):
        air_streams.stream_daily(
            lake, stream_landed(spark, str(tmp_path), "air_snapshots")
        )


def test_late_reading_rewrites_only_partitions_of_affected_alert(spark, lake, tmp_path):
    def ingest_empty_station_readings(*times) -> set[Path]:
        rows = [bike_row("a", f"2025-01-{time}-00-00Z", 0) for time in times]
        write_to_inbox(tmp_path, "bike_readings", with_row_numbers(rows))
        stream_df = stream_landed(spark, str(tmp_path), "bike_readings")
        bike_streams.stream_critical_alerts(lake, stream_df).awaitTermination()
        return set(Path(lake.root).glob("live/critical_alerts/period=*/*.parquet"))

    rewritten_files = ingest_empty_station_readings(
        "10T12", "11T12", "12T12"
    ) - ingest_empty_station_readings("10T10")
    assert [path.parent.name for path in rewritten_files] == ["period=2025-01-10T12"]
    ingest_empty_station_readings("13T12")
    assert values(bike_streams.critical_alerts(lake), "readings") == [1, 1, 1, 2]
    markers = Path(lake.root).glob("live/critical_alerts/_updates/[!.]*")
    assert [path.name for path in markers] == ["applied"]
