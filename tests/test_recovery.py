"""Test rollback, repair and ingestion, including interrupted runs. All files are synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from citylake.cli import main
from citylake.plans import air, bikes, weather
from citylake.queries.cross import lake_correction_rollback, lake_redelivery_refresh
from citylake.runtime import run_concurrently
from citylake.sources.table import Table
from tests.helpers import (
    bike_row,
    create_df,
    with_row_numbers,
    values,
    weather_row,
    write_landed,
)
from tests.test_jobs import stop
from tests.test_updates import SNAPSHOT_FILE, make_snapshot_df

NEXT_DAY_READING = bike_row(time="2025-01-17T10-00-00Z", bikes=2)


def counts(lake) -> list[int]:
    return values(lake.silver_bikes.read(), "bikes_available")


def make_requests_df(spark, *requests):
    return create_df(spark, "source_file string, delivery int", requests)


def read_file_contents(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def make_partial_write(write):
    """Wrap ``write`` so that a Silver write fails after committing only one of its partitions."""

    def write_partially(table, df, *args):
        if "/silver/" not in table.path:
            return write(table, df, *args)
        write(table, df.filter(df["source_file"] == SNAPSHOT_FILE))
        raise InterruptedError

    return write_partially


def test_latest_version_is_loaded_when_intermediate_version_is_missing(spark, lake):
    for bike_count in (5, 7, 9):
        lake.bronze_bikes.land(make_snapshot_df(spark, bike_count))
    (second_version,) = Path(lake.bronze_bikes.path).rglob("*@2")
    second_version.unlink()
    bikes.load_bronze(lake)
    assert counts(lake) == [9]


def test_redelivery_and_rollback_match_hand_computed_results(spark, tmp_path):
    lines = [weather_row(source_file=f"2024/{name}.csv", tmp="+0015") for name in "abc"]
    corrected_csv = (
        "STATION,DATE,TMP\n1,2023-12-31T00:00:00,20\n1,2024-01-01T00:00:00,21"
    )
    tables = {
        "weather_obs": with_row_numbers(lines),
        "weather_archive": [
            ("2024/a.csv", corrected_csv),
            ("2024/b.csv", '"cut'),
            ("2024/d.csv", corrected_csv),
        ],
        "bike_readings": with_row_numbers([bike_row(bikes=0, slots=0)]),
        "bike_files": [(SNAPSHOT_FILE, json.dumps([bike_row(bikes=9)]))],
    }
    data_dir = write_landed(tmp_path, tables)
    queries = lake_redelivery_refresh, lake_correction_rollback
    refreshed, rolled_back = run_concurrently(
        spark, [lambda q=q: values(q(spark, data_dir)) for q in queries]
    )
    assert refreshed == [
        ("bikes", SNAPSHOT_FILE, "redelivered", 1, 9),
        ("weather", "2024/a.csv", "redelivered", 2, 4.1),
        ("weather", "2024/b.csv", "redelivered", 1, 1.5),
        ("weather", "2024/c.csv", "landed", 1, 1.5),
        ("weather", "2024/d.csv", "new", 2, 4.1),
    ]
    assert rolled_back == [
        ("bikes", SNAPSHOT_FILE, 1, 9, 0, None),
        ("weather", "2024/a.csv", 2, 4.1, 1, 1.5),
        ("weather", "2024/b.csv", 1, 1.5, 1, 1.5),
        ("weather", "2024/c.csv", 1, 1.5, 1, 1.5),
        ("weather", "2024/d.csv", 2, 4.1, 2, 4.1),
    ]
