"""Test job reruns, restarts and missing inputs. The corrupt files are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citylake.cli import main
from citylake.plans import air, bikes, weather
from citylake.queries.catalog import QUERIES
from citylake.queries.cross_sql import LAKE_FULL_REFRESH
from citylake.sources.table import Table
from tests.helpers import (
    LYON,
    air_document,
    bike_row,
    create_df,
    with_row_numbers,
    sensor,
    air_site,
    values,
    weather_row,
)


def stop(*_, **__):
    raise InterruptedError


def test_redelivered_weather_file_replaces_only_its_own_rows(spark, lake):
    lines = [
        weather_row(
            f"2024-01-{day}T00:00:00", source_file=f"2024/{name}.csv", station=name
        )
        for name in "gfedcba"
        for day in (12, 11)
    ]
    for _ in range(2):
        weather.load_lines(
            lake, create_df(spark, "weather_obs", with_row_numbers(lines))
        )
    redeliveries = [
        ("2024/a.csv", "STATION,DATE\na,2023-12-31T00:00:00"),
        ("2024/b.csv", 'STATION,DATE\nb,"2024-01'),
        ("2024/c.csv", "STATION,DATE\n"),
    ]
    status_counts = weather.load_files(
        lake, create_df(spark, "weather_archive", redeliveries)
    )
    assert status_counts == {"cleaned": 1, "empty": 1, "error": 1}
    assert values(lake.silver_weather.read(), "station_id") == sorted(
        "a" + "bcdefg" * 2
    )
    skipped = values(lake.skipped_files("weather").read(), "source_file", "status")
    assert skipped == [("2024/b.csv", "error"), ("2024/c.csv", "empty")]
    with pytest.raises(ValueError, match="is partitioned by"):
        weather.load_lines(
            replace(lake, weather_shards=9), create_df(spark, "weather_obs", lines)
        )
    for path in Path(lake.silver_weather.path).rglob("*.parquet"):
        rows = [
            (r["station_id"], r["timestamp"])
            for r in pq.ParquetFile(path).read().to_pylist()
        ]
        assert "year=2024" in path.parts and rows == sorted(rows)


def test_redelivered_snapshot_replaces_its_rows_even_with_no_valid_rows(spark, lake):
    file_names = [f"snapshot_2025-01-16T0{hour}-00-00Z.json" for hour in range(5)]
    bikes.load_rows(
        lake,
        create_df(
            spark,
            "bike_readings",
            with_row_numbers([bike_row(n, source_file=n) for n in file_names]),
        ),
    )
    contents = [json.dumps([bike_row("new")]), "[{}]", "[]", "[{"]
    for _ in range(2):
        status_counts = bikes.load_files(
            lake, create_df(spark, "bike_files", list(zip(file_names, contents)))
        )
        assert status_counts == {"cleaned": 1, "empty": 2, "error": 1}
        assert values(lake.silver_bikes.read(), "station_id") == [
            "new",
            *file_names[2:],
        ]


def test_late_merge_interrupted_between_upserts_drops_emptied_day_on_retry(
    spark, lake, monkeypatch
):
    original_doc = air_document(
        air_site(sensor("10")), air_site(sensor("20", sensor_id="2"), at=LYON)
    )
    other_doc = air_document(
        air_site(sensor("50", time="2025-01-10T23:59:59Z")), day="2025-01-11"
    )
    air.load_documents(
        lake, create_df(spark, "air_snapshots", [original_doc, other_doc])
    )
    air.build_gold(lake)
    correction = {"results": [air_site(sensor("30", time="2025-01-10T00:00:00Z"))]}
    files_df = create_df(
        spark, "air_files", [{**original_doc, "content": json.dumps(correction)}]
    )

    upserts = iter([Table.upsert, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Table, "upsert", lambda *args, **kwargs: next(upserts)(*args, **kwargs)
        )
        air.merge_late_files(lake, files_df)
    for expected_days in ([10, 16], [10]):
        affected_df = air.merge_late_files(lake, files_df)
        assert [day.day for day in values(affected_df, "date")] == expected_days
        assert values(lake.silver_air.read(), "value") == [20, 30, 50]
        assert values(lake.gold(air.GOLD_TABLE).read(), "date", "city", "avg_pm25") == [
            (date(2025, 1, 10), "paris", 40),
            (date(2025, 1, 16), "lyon", 20),
        ]


def test_report_without_data_returns_nonzero_exit_code(lake):
    assert main(["report", "air", "--lake", lake.root]) == 1


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
