"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from citylake import runtime
from citylake.operators.weather.stations import skip_other_stations
from citylake.plans import air
from citylake.queries import inputs
from citylake.queries.catalog import QUERIES
from tests.helpers import (
    air_document,
    assert_same_table,
    create_df,
    physical_plan,
    sensor,
    air_site,
)


@pytest.fixture
def plan_of(spark, data_root, monkeypatch):
    """Return a function that plans a query as if its tables were too large to broadcast."""
    monkeypatch.setattr(
        inputs, "skip_other_stations", partial(skip_other_stations, max_stations=0)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: physical_plan(
        QUERIES[name](session, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "weather_decode": 0,
        "air_site_cities": 0,
        "air_reading_checks": 0,
        "bike_fill_rate": 1,
        "extreme_days": 2,
        "pollutant_daily": 2,
        "bike_station_flows": 2,
        "bike_critical_spells": 3,
    }.items(),
)
def test_core_jobs_have_expected_shuffle_count_and_no_python_udfs_or_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_deduplication_has_no_partial_stage_and_timestamps_are_parsed_once(plan_of):
    plan = plan_of("bike_fill_rate")
    # Duplicates are dropped before any later shuffle. Dropping them before the first shuffle
    # would require sorting whole files.
    assert re.findall(r"row_number\(\), 1, (\w+)", plan) == ["Final"]
    assert plan.count("RLIKE") == 1


def test_unused_columns_and_sources_are_pruned(plan_of):
    read_schema = (
        "struct<source_file:string,row_no:bigint,station:string,date:string,tmp:string>"
    )
    assert f"ReadSchema: {read_schema}" in plan_of("seasonal_temperature")
    assert "sensors" not in plan_of("air_site_cities")
    assert "bike_readings" not in plan_of("wind_dispersion_points")


@pytest.mark.parametrize(
    "name", ["cross_city_hourly", "air_readings_with_weather", "condition_impact"]
)
def test_unbounded_tables_have_no_forced_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("cross_city_hourly", ["air_snapshots", "bike_readings", "weather_obs"]),
        ("cycling_weather_bands", ["bike_readings", "weather_obs"]),
        ("delivery_status_counts", ["air_files", "bike_files", "weather_archive"]),
    ],
)
def test_each_large_table_is_scanned_once(plan_of, monkeypatch, name, tables):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(plan_of(name))
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", "".join(plans))) == tables


def test_city_weather_is_unchanged_without_broadcast_prefilter(
    spark, data_root, monkeypatch
):
    run_query = partial(QUERIES["weather_city_daily"], spark, str(data_root / "sf0.01"))
    expected = run_query().toArrow()
    monkeypatch.setattr(
        inputs, "skip_other_stations", partial(skip_other_stations, max_stations=0)
    )
    assert_same_table(run_query(), expected)


def test_city_filter_prunes_silver_partitions(spark, lake):
    air.load_documents(
        lake, create_df(spark, "air_snapshots", [air_document(air_site(sensor()))])
    )
    plan = physical_plan(lake.silver_air.read(F.col("city") == "lyon"))
    assert re.search(r"PartitionFilters: .*city#\d+ = lyon", plan)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    def mock_session(master: str, conf: dict):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    monkeypatch.setattr(runtime.tempfile, "tempdir", str(tmp_path))
    assert (
        runtime.get_checkpoint_dir(
            mock_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    assert (
        Path(runtime.get_checkpoint_dir(mock_session("local[2]", {}))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_session("yarn", {}))
