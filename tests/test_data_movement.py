"""Tests for the sorts, shuffles and rewrites that determine job cost. All data is synthetic."""

import json
import math
import random
import re
from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from citylake.llm.repeats import find_repeat_groups
from citylake.operators import dedup, frames
from citylake.operators.air.clean import clean_air
from citylake.operators.bikes import rollups
from citylake.operators.bikes.clean import (
    clean_bikes,
    filter_valid_bikes,
    with_fill_rate,
)
from citylake.operators.bikes.history import station_history
from citylake.operators.bikes.series import build_station_series
from citylake.plans import bikes
from citylake.queries import inputs
from citylake.queries.catalog import QUERIES
from citylake.sources import bronze
from citylake.sources.table import Table
from tests.helpers import (
    air_document,
    arrow_table,
    bike_row,
    create_df,
    collect_ordered,
    with_row_numbers,
    physical_plan,
    collect_records,
    sensor,
    air_site,
    values,
    write_landed,
)
from tests.llm.corpora import make_documents_df, random_text

RURAL_FIELDS = {"at": (46.5, 0.5), "ville": "Village"}


@pytest.fixture
def silver_writes(monkeypatch) -> list[list]:
    """Capture the `bikes_available` values of each write to a Silver table."""
    writes, original_writer = [], Table._writer

    def spy_writer(table, df, *args):
        if "/silver/" in table.path:
            writes.append(values(df, "bikes_available"))
        return original_writer(table, df, *args)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return writes


def make_bike_readings_df(spark):
    rows = [
        bike_row(station, f"2025-01-16T1{hour}-00-00Z")
        for hour in "012"
        for station in "abc"
    ]
    return create_df(spark, "bike_readings", with_row_numbers(rows))


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written to Parquet or checkpointed."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_parquet(writer, *args, **kwargs):
        captured_plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def spy_checkpoint(df):
        captured_plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return captured_plans


def test_repeat_groups_avoid_broadcast_and_range_partitioning_on_full_suffix(
    spark, plans
):
    passage = random_text(1, 300)
    groups_df = find_repeat_groups(
        make_documents_df(spark, [f"A{passage}B", f"C{passage}D"])
    )
    plans.append(physical_plan(groups_df))
    assert values(groups_df, "doc_id", "length") == [
        (0, len(passage)),
        (1, len(passage)),
    ]
    assert "Broadcast" not in "".join(plans)
    assert not re.search(r"rangepartitioning\(.* suffix#\d+ ASC", "".join(plans))


def sorts_before_shuffle(df, *plans: str) -> bool:
    """Return whether any plan sorts all scanned readings map-side, which spills on large files."""
    map_side_sort_pattern = (
        r"(row_no|sensor_no)#\w+ ASC NULLS FIRST\], row_number\(\), 1, Partial"
    )
    return bool(re.search(map_side_sort_pattern, "".join([physical_plan(df), *plans])))


def read_station_ids(table_dir: str) -> str:
    (file,) = Path(table_dir).glob("*=2025-01-16/*.parquet")
    return "".join(pq.ParquetFile(file).read()["station_id"].to_pylist())


def test_bronze_history_is_clustered_by_station_and_cleaned_without_map_side_sort(
    spark, lake
):
    history = lake.bronze_history("bikes")
    history.land(make_bike_readings_df(spark))
    (batch_dir,) = Path(history.path, "rows").iterdir()
    assert read_station_ids(batch_dir) == "aaabbbccc"
    assert not sorts_before_shuffle(clean_bikes(history.read()))


@pytest.mark.parametrize(("stretch_bytes", "runs"), [(1, 9), (1 << 20, 3)])
def test_sort_within_chunks_clusters_equal_keys_in_each_chunk(
    spark, stretch_bytes, runs
):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 0) AS kind"
    )
    clustered_rows = collect_ordered(
        frames.sort_within_chunks(df, "kind", stretch_bytes=stretch_bytes)
    )
    assert sorted(clustered_rows) == collect_ordered(df)
    assert len(list(groupby(kind for _, kind in clustered_rows))) == runs


@pytest.fixture
def landed(spark, tmp_path) -> str:
    tables = {
        "bike_readings": collect_records(make_bike_readings_df(spark)),
        "air_snapshots": [air_document(air_site(sensor("20")))],
    }
    return write_landed(tmp_path, tables)


def test_full_width_bikes_match_silver_rows(spark, landed):
    full_width_df = inputs.full_width_bikes(spark, landed)
    assert values(full_width_df) == values(clean_bikes(make_bike_readings_df(spark)))
    assert not sorts_before_shuffle(full_width_df)


def test_station_history_avoids_map_side_sort(spark):
    assert not sorts_before_shuffle(
        station_history(filter_valid_bikes(make_bike_readings_df(spark)))
    )


def test_silver_stays_clustered_by_station_after_upsert(spark, lake):
    bikes.load_rows(lake, make_bike_readings_df(spark))
    bikes.load_rows(lake, make_bike_readings_df(spark).filter("row_no < 2"))
    assert read_station_ids(lake.silver_bikes.path) == "aaabbbcc"


def test_compaction_sorts_rows_before_shuffling(spark, lake, monkeypatch):
    table = lake.silver_bikes
    staged_ids = []
    original_publish = Table._publish
    df = filter_valid_bikes(make_bike_readings_df(spark)).coalesce(1)
    df.write.option("maxRecordsPerFile", 6).parquet(
        f"{table.path}/snapshot_date=2025-01-16"
    )

    def spy_publish(table, update):
        files = Path(table.path, "_updates").glob("*/rows/*.parquet")
        staged_ids.extend(
            pq.read_table(file)["station_id"].to_pylist() for file in files
        )
        original_publish(table, update)

    monkeypatch.setattr(Table, "_publish", spy_publish)
    assert table.compact() == 1
    assert sum(map(len, staged_ids)) == 9 and all(
        ids == sorted(ids) for ids in staged_ids
    )


def test_weather_cleaning_avoids_map_side_sort(spark, landed):
    assert not sorts_before_shuffle(inputs.weather(spark, landed))


def test_air_cleaning_avoids_map_side_sort(spark, landed):
    assert not sorts_before_shuffle(inputs.air(spark, landed))


def test_city_hourly_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["cross_city_hourly"](spark, landed), *plans)


def test_bike_silver_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["bike_silver"](spark, landed), *plans)


def test_weather_bands_avoid_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["cycling_weather_bands"](spark, landed), *plans
    )


def test_bike_gold_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["bike_gold_build"](spark, landed), *plans)


def test_rain_effect_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["rain_effect_on_bikes"](spark, landed), *plans
    )


def test_pollution_effect_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["pollution_effect_on_bikes"](spark, landed), *plans
    )


def test_fill_forecast_sorts_by_station_at_most_once_per_lag_plan(spark, landed, plans):
    QUERIES["bike_fill_forecast"](spark, landed)
    station_sort_pattern = r"\) Sort\n.*\nArguments: \[station_id"
    assert (
        max(
            len(re.findall(station_sort_pattern, plan))
            for plan in plans
            if "lag(" in plan
        )
        == 1
    )


def test_rebalancing_pairs_avoid_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["bike_rebalancing_pairs"](spark, landed), *plans
    )


def test_fill_rate_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["bike_fill_rate"](spark, landed), *plans)


def test_cyclist_alerts_avoid_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["stream_cyclist_alerts"](spark, landed), *plans
    )


def test_city_daily_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["cross_city_daily"](spark, landed), *plans)


def test_cross_report_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(QUERIES["cross_report"](spark, landed), *plans)


def test_station_status_avoids_map_side_sort(spark, landed, plans):
    assert not sorts_before_shuffle(
        QUERIES["stream_bike_station_status"](spark, landed), *plans
    )


def test_bronze_reader_batches_small_files_and_flushes_after_large_file(
    spark, tmp_path
):
    contents = [b"a", b"", b"c" * (1 << 20), b"d", b"e"]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content)
    requests = [(f"{index}.csv", 1, 1, None) for index in range(5)]
    request_table = arrow_table(
        "name string, first int, latest int, but array<int>", requests
    )
    batches = bronze._read_files(f"file://{tmp_path}", request_table.to_batches())
    assert [batch["content"].to_pylist() for batch in batches] == [
        contents[:3],
        contents[3:],
    ]


def test_upsert_aggregates_existing_rows_by_source_file_before_join(
    spark, lake, monkeypatch
):
    silver = lake.silver_bikes
    df = filter_valid_bikes(make_bike_readings_df(spark))
    silver.overwrite(df)
    collected_dfs = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_dfs.append(self) or original_collect(self),
    )
    silver.upsert(df.filter("station_id != 'c'"), ["source_file"])
    (join_plan,) = [
        plan for plan in map(physical_plan, collected_dfs) if "Join" in plan
    ]
    assert re.search(
        r"Keys \[1\]: \[source_file#\d+\]\nFunctions .*partial_count", join_plan
    )
    assert values(silver.read(), "station_id") == list("aaabbb")


def get_silver_bike_plan(plans: list[str]) -> str:
    (plan,) = [plan for plan in plans if " AS snapshot_date" in plan]
    return plan


@pytest.fixture
def shuffles_of(spark, landed, plans, monkeypatch):
    """Return a function that lists a query's hash shuffles as (first key, partition count).

    The per-task size limit is patched so that the bike readings need 20 sort tasks.
    """
    file_size = Path(landed, "bike_readings.parquet").stat().st_size
    monkeypatch.setattr(
        "citylake.runtime.FILE_BYTES_PER_SORT", file_size / 19.5, raising=False
    )

    def get_shuffles(query_name: str) -> list[tuple[str, int]]:
        plans.append(physical_plan(QUERIES[query_name](spark, landed)))
        matches = re.findall(
            r"Arguments: hashpartitioning\((\w+)#.*, (\d+)\), ", "".join(plans)
        )
        return [(key, int(num_partitions)) for key, num_partitions in matches]

    return get_shuffles


def get_bike_shuffle_keys(plans: list[str]) -> list[str]:
    """Return the first partitioning key of each shuffle of bike readings."""
    shuffle_pattern = r"\) Exchange\nInput .*bikes_available.*\nArguments: \w+\((\w+)"
    return re.findall(shuffle_pattern, "".join(plans))


def test_city_hourly_shuffles_once_for_dedup_and_once_for_deltas(shuffles_of, plans):
    assert ("_lot", 20) in shuffles_of("cross_city_hourly")
    assert get_bike_shuffle_keys(plans) == ["_lot", "_lot"]


def test_large_date_partition_is_cleaned_and_written_by_multiple_tasks(
    spark, lake, plans, monkeypatch
):
    monkeypatch.setattr("citylake.sources.table.ROWS_PER_LOT", 10, raising=False)
    monkeypatch.setattr(
        "citylake.operators.dedup.sorting_tasks", lambda _: 16, raising=False
    )
    large_day = [bike_row(station) for station in [*"abcdefghijklmnopqrs", None]]
    small_day = [bike_row(station, "2025-01-17T10-00-00Z") for station in "abc"]
    bikes.load_rows(
        lake,
        create_df(
            spark,
            "bike_readings",
            with_row_numbers([*large_day, *small_day, *large_day]),
        ),
    )
    file_days = [
        file.parent.name[-2:]
        for file in Path(lake.silver_bikes.path).glob("*/*.parquet")
    ]
    assert 1 < file_days.count("16") <= 4 and file_days.count("17") == 1
    assert values(lake.silver_bikes.read(), "row_no") == list(range(23))
    assert get_silver_bike_plan(plans).count(") Exchange") == 1


def test_weather_bands_partitions_scale_with_input_size(shuffles_of, plans):
    assert ("_lot", 20) in shuffles_of("cycling_weather_bands")
    assert get_bike_shuffle_keys(plans) == ["_lot", "_lot"]


def test_bike_gold_shuffles_full_width_rows_once(shuffles_of, plans):
    assert ("_lot", 20) in shuffles_of("bike_gold_build")
    assert get_silver_bike_plan(plans).count(") Exchange") == 1


def test_rain_effect_shuffles_bike_readings_once(shuffles_of, plans):
    assert ("_lot", 20) in shuffles_of("rain_effect_on_bikes")
    assert get_bike_shuffle_keys(plans) == ["_lot"]


def test_station_series_deduplicates_and_computes_deltas_across_midnight_in_one_sort(
    spark,
):
    before_midnight = "2025-01-16T23-00-00Z"
    after_midnight = "2025-01-17T01-00-00Z"
    rows = [
        bike_row(time=time, bikes=n)
        for time, n in [(before_midnight, 3), (before_midnight, 9), (after_midnight, 4)]
    ]
    rows.append(bike_row(time=before_midnight, bikes=7, source_file="z.json"))
    fill_rate_df = with_fill_rate(
        filter_valid_bikes(create_df(spark, "bike_readings", with_row_numbers(rows)))
    )
    series_df = build_station_series(fill_rate_df)
    assert re.findall(r"\) (Exchange|Sort)", physical_plan(series_df)) == [
        "Exchange",
        "Sort",
    ]
    assert values(series_df, "row_no", "change", "step_seconds") == [
        (0, None, None),
        (2, 1, 7200),
    ]


def test_pollution_effect_shuffles_readings_once_without_location_columns(
    shuffles_of, plans
):
    assert ("_lot", 20) in shuffles_of("pollution_effect_on_bikes")
    assert get_bike_shuffle_keys(plans) == ["_lot"]
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*bikes_available.*", plans[-1])
    assert not re.search("latitude|longitude|ville", shuffle_input)


def test_fill_rate_partitions_scale_with_input_size(shuffles_of, monkeypatch):
    assert shuffles_of("bike_fill_rate") == [("_lot", 20)]
    monkeypatch.setattr("citylake.runtime.FILE_BYTES_PER_SORT", 1)
    assert shuffles_of("bike_fill_rate")[-1] == ("_lot", 200)


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark):
    df = make_bike_readings_df(spark)
    plan = physical_plan(clean_bikes(spark.createDataFrame(df.rdd, df.schema)))
    assert re.findall(r"hashpartitioning\(_lot#\d+, (\d+)\)", plan) == ["8"]


def test_cyclist_alerts_partitions_scale_with_batch_size(shuffles_of):
    partition_counts = [
        count for key, count in shuffles_of("stream_cyclist_alerts") if key == "_lot"
    ]
    assert len(partition_counts) == 2 and min(partition_counts) >= 20


def test_city_daily_partitions_scale_with_input_size(shuffles_of):
    assert ("_lot", 20) in shuffles_of("cross_city_daily")


def test_cross_report_partitions_scale_with_input_size(shuffles_of):
    assert ("_lot", 20) in shuffles_of("cross_report")


def test_station_status_partitions_scale_with_batch_size(shuffles_of):
    assert ("_lot", 20) in shuffles_of("stream_bike_station_status")


def urban_and_rural_readings() -> list[dict]:
    """Build readings for stations in Paris and stations far from any city.

    Two more stations move from the rural location to Paris, each with a duplicate reading.
    """
    first, second, third = times = [f"2025-01-16T1{hour}-00-00Z" for hour in "012"]
    rows = [bike_row("urban", time) for time in times]
    rows += [bike_row("named", time, at=RURAL_FIELDS["at"]) for time in times]
    rows += [
        bike_row(station, time, **RURAL_FIELDS)
        for station in ("rural", "remote")
        for time in times
    ]
    for station in ("moved", None):
        rows += [
            bike_row(station, first, 1, **RURAL_FIELDS),
            bike_row(station, second, 2, **RURAL_FIELDS),
        ]
        rows += [bike_row(station, second, 0), bike_row(station, third, 9)]
    return with_row_numbers(rows)


@pytest.mark.parametrize(("max_skipped", "rows_left"), [(0, 20), (1, 17), (9, 14)])
def test_city_station_prefilter_does_not_change_rollups(spark, max_skipped, rows_left):
    readings_df = create_df(spark, "bike_readings", urban_and_rural_readings())
    filtered_df = rollups.prefilter_city_stations(readings_df, max_skipped=max_skipped)
    assert filtered_df.count() == rows_left
    full_df, subset_df = (
        with_fill_rate(clean_bikes(df)) for df in (readings_df, filtered_df)
    )
    for rollup in (
        rollups.bikes_city_daily,
        rollups.bikes_city_hourly,
        rollups.moves_city_hourly,
    ):
        assert values(rollup(subset_df)) == values(rollup(full_df))


@pytest.fixture
def stations_shuffled_by(spark, tmp_path, monkeypatch):
    """Return a function that lists the station IDs in each of a query's shuffles of bike readings."""
    tables = {
        "bike_readings": urban_and_rural_readings(),
        "air_snapshots": [air_document(air_site(sensor()))],
    }
    input_dir = write_landed(tmp_path, tables)
    shuffled_ids = []
    original_in_lots = dedup.in_lots

    def spy_in_lots(df, bucket):
        if "bikes_available" in df.columns:
            shuffled_ids.append(set(collect_ordered(df, "station_id")))
        return original_in_lots(df, bucket)

    monkeypatch.setattr(dedup, "in_lots", spy_in_lots)
    monkeypatch.setattr("citylake.operators.bikes.series.in_lots", spy_in_lots)

    def get_shuffled_stations(query_name: str) -> list[set]:
        QUERIES[query_name](spark, input_dir)
        return shuffled_ids

    return get_shuffled_stations


@pytest.mark.parametrize("name", ["cycling_weather_bands", "cross_city_hourly"])
def test_city_hourly_shuffles_only_city_stations(stations_shuffled_by, name):
    city_stations = {"urban", "named", "moved"}
    assert stations_shuffled_by(name) == [{*city_stations, None}, city_stations]


@pytest.mark.parametrize("name", ["rain_effect_on_bikes", "pollution_effect_on_bikes"])
def test_bike_movement_queries_shuffle_only_city_stations(stations_shuffled_by, name):
    assert stations_shuffled_by(name) == [{"urban", "named", "moved"}]


def test_cyclist_alerts_shuffle_only_city_stations(stations_shuffled_by):
    assert stations_shuffled_by("stream_cyclist_alerts") == [
        {"urban", "named", "moved", None}
    ]


@pytest.mark.parametrize(
    "name", ["cross_city_daily", "bike_city_daily", "condition_impact"]
)
def test_city_daily_shuffles_only_city_stations(stations_shuffled_by, name):
    assert stations_shuffled_by(name) == [{"urban", "named", "moved", None}]


def test_cross_report_shuffles_only_city_stations(stations_shuffled_by):
    assert stations_shuffled_by("cross_report") == [{"urban", "named", "moved", None}]
