"""Tests for raw file ingestion, download and parsing, using synthetic and often malformed data."""

import json
from functools import partial
from pathlib import Path
from urllib.error import HTTPError

import pytest

from citylake.operators.air.clean import clean_air
from citylake.plans import air, bikes, weather
from citylake.sources import archive, formats
from tests.helpers import (
    air_document,
    create_df,
    collect_ordered,
    collect_records,
    sensor,
    air_site,
    values,
)
from tests.odd_tables import generate_edge_case_tables

FILES_SCHEMA = "source_file string, content string"


def make_files_df(spark, *contents):
    return create_df(
        spark,
        FILES_SCHEMA,
        [(f"{index}.json", text) for index, text in enumerate(contents)],
    )


def test_landing_round_trips_special_file_names_without_path_traversal(
    spark, lake, tmp_path
):
    names = [
        "2024/1.csv",
        "2024/../../../x",
        "/etc/x",
        "_a",
        ".b",
        "c._COPYING_",
        "é *%2A+:",
        "~d",
        "",
    ]
    files = [(name, f"é\r\n{name}") for name in [*names, "2024"]] + [
        ("2024/blank.csv", "")
    ]
    lake.bronze_weather.land(
        create_df(spark, FILES_SCHEMA, [*files, ("2024/failed.csv", None)])
    )
    assert values(lake.bronze_weather.read(), "source_file", "content") == sorted(files)
    bronze_dir = Path(lake.bronze_weather.path)
    assert (bronze_dir / "2024/1.csv").read_bytes() == "é\r\n2024/1.csv".encode()
    assert all(
        path.is_relative_to(bronze_dir)
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_redelivered_file_is_versioned_instead_of_overwritten(spark, lake):
    lake.bronze_bikes.land(make_files_df(spark, "first"))
    status_df = lake.bronze_bikes.land(make_files_df(spark, "second", "new", None))
    assert values(status_df, "source_file", "version", "status") == [
        ("0.json", 2, "redelivered"),
        ("1.json", 1, "landed"),
        ("2.json", None, "failed"),
    ]
    assert values(lake.bronze_bikes.land(make_files_df(spark, "first")), "status") == [
        "skipped"
    ]
    assert values(lake.bronze_bikes.read(), "source_file", "version", "content") == [
        ("0.json", 1, "first"),
        ("0.json", 2, "second"),
        ("1.json", 1, "new"),
    ]


def test_air_documents_round_trip_through_bronze(spark, lake):
    documents_df = create_df(
        spark, "air_snapshots", generate_edge_case_tables()["air_snapshots"]
    )
    assert air.land_documents(lake, documents_df) == {"landed": documents_df.count()}
    actual_df = formats.parse_air_files(air.read_bronze_files(lake)).select(
        documents_df.columns
    )
    assert (
        actual_df.exceptAll(documents_df).isEmpty()
        and documents_df.exceptAll(actual_df).isEmpty()
    )


def test_each_poll_is_written_as_one_json_array_in_request_order(spark, lake):
    networks_df = create_df(spark, "bike_networks", [("n", "Vélo", {"country": "fr"})])
    payloads = [
        (2, "n", "T1", {"stations": [{"id": "c"}]}),
        (1, "n", "T1", {"stations": [{"id": "b", "free_bikes": 2}, {"id": "a"}]}),
        (3, "n", "T1", None),
        (4, "n", "T2", {"stations": []}),
    ]
    bikes.collect_snapshots(
        lake, networks_df, create_df(spark, "bike_payloads", payloads)
    )
    (file,) = Path(lake.bronze_bikes.path).iterdir()
    stations = json.loads(file.read_bytes())
    assert (file.name, [s["station_id"] for s in stations]) == (
        "snapshot_T1.json",
        ["b", "a", "c"],
    )
    first_station = stations[0]
    assert (first_station["reseau"], first_station["ville"], len(first_station)) == (
        "Vélo",
        "inconnue",
        9,
    )


def test_download_retries_only_transient_errors_and_skips_landed_files(
    spark, lake, tmp_path
):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def fetch(request):
        scenario = request["source_file"][5:11]
        with (call_log_dir / scenario).open("a") as call_log:
            call_log.write("x")
            attempt = call_log.tell()
        if scenario == "absent":
            raise FileNotFoundError
        if scenario == "broken" or (scenario == "shaky_" and attempt < 3):
            raise TimeoutError
        return b"" if scenario == "hollow" else b"text"

    scenarios = ["absent", "broken", "hollow", "landed", "shaky_"]
    catalog_df = create_df(
        spark,
        "station_catalog",
        [(scenario, "1", None, "FR") for scenario in scenarios],
    )
    remote = archive.Archive(lambda requests_df: requests_df, fetch, retry_waits=(0, 0))
    landed_df = create_df(spark, "source_file string", [("2025/landed00001.csv",)])
    download = partial(
        weather.download_missing,
        lake,
        catalog_df,
        remote,
        2025,
        0,
        landed_elsewhere=landed_df,
    )

    def get_attempt_counts():
        return {path.name: path.stat().st_size for path in call_log_dir.iterdir()}

    first_run_statuses = [
        "unavailable",
        "unavailable",
        "downloaded",
        "skipped",
        "downloaded",
    ]
    assert (
        collect_ordered(download().orderBy("source_file"), "status")
        == first_run_statuses
    )
    assert get_attempt_counts() == {"absent": 1, "broken": 3, "hollow": 1, "shaky_": 3}
    assert (
        collect_ordered(download().orderBy("source_file"), "status")
        == first_run_statuses[:2] + ["skipped"] * 3
    )
    assert get_attempt_counts() == {"absent": 2, "broken": 6, "hollow": 1, "shaky_": 3}


@pytest.mark.parametrize(
    ("code", "failure"), [(404, FileNotFoundError), (503, HTTPError)]
)
def test_only_http_404_raises_file_not_found(monkeypatch, code, failure):
    def raise_http_error(url, timeout):
        raise HTTPError(url, code, "refused", None, None)

    monkeypatch.setattr(archive, "urlopen", raise_http_error)
    with pytest.raises(failure):
        archive.url_archive("https://archive.invalid").fetch(
            {"source_file": "2025/1.csv"}
        )


def test_station_catalog_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(
        '" usaf ",WBAN,"ELEV(M)",CTRY ,LAT,LON\n"071490","00001",9,"FR ",+48.7,n/a\n'
    )
    assert values(formats.read_station_catalog(spark, str(path))) == [
        ("071490", "00001", None, "FR ", 48.7, None)
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    files_df = make_files_df(
        spark,
        '\ufeffSTATION,DATE,TMP\r\n\r\n01,a,"1,1",surplus\r\n02,b\r\n',
        '\n" Tmp ",name, "date" ,station,TMP\n"2,1","A ""B"", C",c,03,"9,9"',
        "STATION,TMP\n04,3\n",
        'STATION,DATE\n05,e\n06,"cut off',
        " \n",
        None,
    )
    parsed_df = formats.parse_weather_files(files_df)
    assert collect_ordered(parsed_df, "problem") == [None] * 3 + ["error"] * 3
    assert values(
        formats.weather_lines(parsed_df), "station", "row_no", "date", "tmp", "vis"
    ) == [
        ("01", 0, "a", "1,1", None),
        ("02", 1, "b", None, None),
        ("03", 0, "c", "2,1", None),
    ]


def test_bike_snapshot_must_be_a_single_valid_json_array(spark):
    malformed = [
        "",
        "null",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][]",
        "[{'a': 1}]",
        "[{}]}",
        '[{}], "a": 1',
    ]
    parseable = [
        "[]",
        ' [{"free_slots": 1, "free_slots": 2.0}]\n',
        '[5, {"latitude": [], "free_slots": 3}]',
    ]
    parsed_df = formats.parse_bike_files(make_files_df(spark, *malformed, *parseable))
    assert collect_ordered(parsed_df, "problem") == ["error"] * len(malformed) + [
        None
    ] * len(parseable)
    assert values(formats.bike_rows(parsed_df), "row_no", "free_slots") == [
        (0, None),
        (0, 2),
        (1, 3),
    ]


@pytest.mark.parametrize("other_keys", ["", '"m": 1, "m": 2, '])
def test_malformed_element_does_not_invalidate_rest_of_air_document(spark, other_keys):
    sites = [
        "junk",
        {"location": 5, "sensors": [sensor()]},
        air_site(
            7, sensor({"a": 1}), sensor(12.5, sensor_id=42), sensor("3", sensor_id="x")
        ),
    ]
    file = {
        **air_document(),
        "content": f'{{{other_keys}"results": {json.dumps(sites)}}}',
    }
    files = [
        file,
        {**file, "source_file": "a.json.tmp"},
        {**file, "content": '{"results": 3}'},
    ]
    parsed_df = formats.parse_air_files(create_df(spark, "air_files", files))
    assert [row["problem"] for row in collect_records(parsed_df)] == [
        None,
        "ignored",
        None,
    ]
    cleaned_df = clean_air(formats.air_documents(parsed_df))
    assert values(cleaned_df, "site_no", "sensor_no", "sensor_id", "value") == [
        (2, 2, "42", 12.5),
        (2, 3, "x", 3),
    ]
