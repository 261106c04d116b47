"""Generate small synthetic landing tables with a high rate of malformed values, duplicates and ties."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import (
    LYON,
    PARIS,
    air_document,
    bike_row,
    with_row_numbers,
    sensor,
    air_site,
)

_START = datetime(2025, 9, 28)
_EDGE_CASE_FILE_NAMES = [
    "../up.json",
    "_hidden.json",
    "a b+c%20*.json",
    "é:[1]/x.json",
    "~x.json",
    ".json",
]
_EDGE_CASE_COORDINATES = [
    (None, 2.0),
    (math.nan, 2.0),
    (48.0, math.inf),
    (0.0, 0.0),
    (95.0, 200.0),
    (90.0, 7.0),
]


class _Fuzzer(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def moment(self, step_minutes: int) -> datetime:
        return _START + timedelta(
            minutes=step_minutes * self.randrange(6 * 1440 // step_minutes)
        )

    def iso_time(self, step_minutes: int):
        text = self.moment(step_minutes).isoformat()
        suffixed = [
            text + suffix
            for suffix in ("Z", "+02:00", "-00:30", ".750", ".5Z", "\n", " ")
        ]
        malformed = [
            None,
            "",
            text[:10],
            text[:16],
            "2025-02-30T00:00:00",
            "2025-09-28T24:00:00",
        ]
        return self.mostly(text, text.replace("T", " "), *suffixed, *malformed)

    def near(self, centre, seed: int):
        rng = random.Random(seed)
        return centre[0] + rng.uniform(-0.006, 0.006), centre[1] + rng.uniform(
            -0.009, 0.009
        )

    def damaged(self, text: str, *edge_cases):
        return self.mostly(text, text[: len(text) // 2], "", " \n", *edge_cases)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    fuzzer = _Fuzzer(seed)
    return {
        **_generate_weather_tables(fuzzer),
        **_generate_bike_tables(fuzzer),
        **_generate_air_tables(fuzzer),
        **_generate_street_tables(fuzzer),
    }


def _generate_weather_tables(fuzzer: _Fuzzer) -> dict[str, list]:
    stations = [
        "07149099999",
        "07150099999",
        "07480099999",
        "123456700001",
        "00000100002",
    ]
    catalog = [
        ("71490", "99999", "A", "FR ", *PARIS),
        ("071490", "99999", "A moved", "FR", 48.9, 2.4),
        ("071500", "99999", "B", "FR", 49.1256, 2.3522),
        ("074800", "99999", "C", "fr", *LYON),
        ("1234567", "1", "Long code", " FR", math.nan, 1.0),
        (None, "1", "No code", "FR", *PARIS),
    ]

    def make_observation(source_file: str) -> dict:
        temp_tenths = fuzzer.choice(
            [-50, -1, 0, 150, 220, 250, 280, 350, 351, fuzzer.randrange(300)]
        )
        wind_speed = fuzzer.choice([0, 30, 60, 120, 200, 201, fuzzer.randrange(100)])
        return {
            "source_file": source_file,
            "station": fuzzer.mostly(fuzzer.choice(stations), None, "", " "),
            "date": fuzzer.iso_time(180),
            "tmp": fuzzer.mostly(
                f"{temp_tenths:+05d},1", None, "+9999,9", "-9999,1", " 12 ,1", "1.5,1"
            ),
            "wnd": fuzzer.mostly(
                f"270,1,N,{wind_speed:04d},1", "999,9,C,0000,1", "270,1", "VRB,1,V,10"
            ),
            "slp": fuzzer.mostly(
                f"{fuzzer.randrange(9900, 10300)},1", "99999,9", "", "1234567890"
            ),
            "aa1": fuzzer.mostly(
                f"01,{fuzzer.choice([0, 0, 0, 1, 2, 100])},9,1", None, "01", "1,9999"
            ),
            "vis": fuzzer.mostly(
                f"{fuzzer.choice([999, 1000, 20000, 30000])},1", "999999", "\t5,1"
            ),
        }

    def make_csv_content() -> str | None:
        columns = [
            "station",
            "date",
            *fuzzer.sample(["tmp", "wnd", "slp", "aa1", "vis"], 4),
            "name",
        ]
        fuzzer.shuffle(columns)
        buffer = io.StringIO()
        quoting = fuzzer.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=fuzzer.choice(["\n", "\r\n\r\n"])
        )
        writer.writerow(
            [fuzzer.choice([name.upper(), f" {name} "]) for name in columns]
        )
        for _ in range(12):
            row = {**make_observation(""), "name": 'LE "HAUT", FR'}
            fields = [(row[name] or "").replace("\n", "") for name in columns]
            writer.writerow(fuzzer.mostly(fields, fields[:3], [*fields, "surplus"]))
        return fuzzer.damaged(buffer.getvalue(), None, "<html>\nClosed\n</html>")

    files = [
        f"{year}/{station}.csv" for year in (2023, 2024, 2025) for station in stations
    ]
    return {
        "station_catalog": catalog + catalog[:1],
        "weather_obs": with_row_numbers(
            [
                make_observation(fuzzer.choice([*files[8:], "loose.csv"]))
                for _ in range(500)
            ]
        ),
        "weather_archive": [
            (name, make_csv_content())
            for name in [*files[:12], "loose.csv", *_EDGE_CASE_FILE_NAMES]
        ],
    }


def _generate_bike_tables(fuzzer: _Fuzzer) -> dict[str, list]:
    def make_snapshot(poll_time: datetime) -> list[dict]:
        timestamp = poll_time.strftime("%Y-%m-%dT%H-%M-%SZ")
        rows = []
        for station_no in fuzzer.choices(range(16), k=18):
            centre = (
                PARIS if station_no < 8 else LYON if station_no < 12 else (-16.5, 180.0)
            )
            latitude, longitude = fuzzer.near(centre, station_no // 2)
            bikes = fuzzer.choice([0, 0, 1, 2, 8, 18, 19, 20, 20])
            fields = {
                "source_file": f"snapshot_{timestamp}.json",
                "station_name": fuzzer.mostly(
                    f"Station {station_no}", None, " É ", "\U0001f6b2", "￿"
                ),
                "reseau": fuzzer.mostly("Network", None, "Other"),
                "ville": fuzzer.mostly(
                    "Paris" if station_no < 8 else "Town", None, "LYON ", "inconnue"
                ),
            }
            row = bike_row(
                fuzzer.mostly(f"s{station_no}", None, "", "é"),
                fuzzer.mostly(
                    timestamp,
                    None,
                    f"{poll_time.isoformat()}Z",
                    timestamp[:-1],
                    "2025-02-30T00-00-00Z",
                ),
                fuzzer.mostly(bikes, None, -1, 2.9, -0.5, math.nan),
                fuzzer.mostly(20 - bikes, None, 15, -3, 0, math.inf),
                fuzzer.mostly(
                    (latitude, (longitude + 180) % 360 - 180), *_EDGE_CASE_COORDINATES
                ),
                **fields,
            )
            rows.append(row)
        return rows

    def make_json_content(poll_time: datetime) -> str:
        stations = [
            {k: v for k, v in row.items() if _is_json_compliant(v)}
            for row in make_snapshot(poll_time)
        ]
        text = json.dumps(
            stations,
            indent=fuzzer.choice([None, 2]),
            ensure_ascii=fuzzer.random() < 0.5,
        )
        return fuzzer.damaged(text, "[]", "[{}]", '{"message": "down"}', text + " x")

    poll_times = sorted({fuzzer.moment(30) for _ in range(150)})
    readings = [row for poll_time in poll_times for row in make_snapshot(poll_time)]
    duplicates = [
        {**row, "source_file": "copy-" + row["source_file"]}
        for row in make_snapshot(poll_times[5])
    ]
    file_names = [
        t.strftime("snapshot_%Y-%m-%dT%H-%M-%SZ.json") for t in poll_times[::3]
    ] + _EDGE_CASE_FILE_NAMES
    api_station = {"id": "s1", "name": "É", "latitude": math.nan, "free_bikes": 2.5}
    return {
        "bike_readings": with_row_numbers(readings + duplicates),
        "bike_files": [
            (name, make_json_content(fuzzer.choice(poll_times))) for name in file_names
        ],
        "bike_networks": [
            ("n1", "One", {"country": "fr", "city": None}),
            ("n2", None, {"country": "FR", "city": "Lyon"}),
            ("n3", "Padded", {"country": "FR ", "city": "Lyon"}),
            ("n4", "Nowhere", None),
        ],
        "bike_payloads": [
            (
                index,
                f"n{index % 5}",
                fuzzer.choice(["2025-10-26T06-56-40Z", "2025-10-26T06:57:40Z", "../x"]),
                fuzzer.choice(
                    [
                        None,
                        {"stations": None},
                        *[{"stations": [api_station, None, api_station]}] * 2,
                    ]
                ),
            )
            for index in range(30)
        ],
    }


def _is_json_compliant(value) -> bool:
    return not isinstance(value, float) or math.isfinite(value)


def _generate_air_tables(fuzzer: _Fuzzer) -> dict[str, list]:
    pollutants = ["PM2.5", "pm25", "pm10", "NO2", "O3 ", "co"]

    def make_reading(site_no: int):
        pollutant = fuzzer.choice(pollutants)
        value = fuzzer.choice(
            ["15", "14.9", "15.1", "45", "25", f"{fuzzer.uniform(0, 40):.2f}"]
        )
        reading = sensor(
            fuzzer.mostly(
                value,
                None,
                "",
                " 7 ",
                "1e1",
                "1000",
                "1000.01",
                "-1",
                "NaN",
                "1d",
                "1e999",
            ),
            fuzzer.mostly(pollutant, None, "co2", "pm1.0", "NO₂", "so2"),
            fuzzer.iso_time(240),
            fuzzer.mostly(f"{site_no}{pollutants.index(pollutant)}", None),
        )
        return fuzzer.mostly(reading, None, {**reading, "parameter": None})

    def make_site(edge_case_coords):
        site_no = fuzzer.randrange(1, 4)
        readings = [make_reading(site_no) for _ in range(6)]
        coords = fuzzer.mostly(
            fuzzer.near(LYON if site_no == 3 else PARIS, site_no),
            None,
            *edge_case_coords,
        )
        site = air_site(
            *readings,
            readings[0],
            at=coords,
            locality=fuzzer.choice([None, "LILLE-Paris", "Nice"]),
        )
        return fuzzer.mostly(
            site, None, {**site, "location": None}, {**site, "sensors": None}
        )

    def make_document(index: int, edge_case_coords) -> dict:
        day = (_START + timedelta(days=index % 6)).date().isoformat()
        document = air_document(
            *[make_site(edge_case_coords) for _ in range(4)],
            day=day,
            name=f"s_{index}.json",
        )
        return fuzzer.mostly(
            document, {**document, "results": None}, {**document, "results": []}
        )

    def make_file(index: int) -> dict:
        document = make_document(index, [(0.0, 0.0), (None, 2.0)])
        text = json.dumps({"meta": {}, "results": document["results"]})
        return {
            **document,
            "content": fuzzer.damaged(
                text, '{"detail": "busy"}', f"[{text}]", text * 2
            ),
        }

    def append_renamed_copies(rows: list[dict], file_names: list[str]) -> list[dict]:
        return rows + [
            {**row, "source_file": name} for row, name in zip(rows, file_names)
        ]

    return {
        "air_snapshots": append_renamed_copies(
            [make_document(n, _EDGE_CASE_COORDINATES) for n in range(60)],
            [*_EDGE_CASE_FILE_NAMES, "raw"],
        ),
        "air_files": append_renamed_copies(
            [make_file(n) for n in range(45, 85)],
            [*_EDGE_CASE_FILE_NAMES, "x.json.tmp", "x.JSON"],
        ),
    }


def _generate_street_tables(fuzzer: _Fuzzer) -> dict[str, list]:
    def random_node_id():
        return fuzzer.mostly(fuzzer.randrange(30), None, 99)

    def random_station_id():
        return fuzzer.mostly(f"s{fuzzer.randrange(12)}", None, "")

    def random_length():
        return fuzzer.mostly(fuzzer.choice([100, 200]), None, 0, -5)

    def make_route_request(request_id: int) -> tuple:
        day = fuzzer.mostly(
            fuzzer.moment(1440).date(), None, _START.date().replace(year=2020)
        )
        return (
            request_id,
            day,
            fuzzer.mostly("paris", "LYON ", None),
            random_station_id(),
            random_station_id(),
        )

    return {
        "street_nodes": [
            (
                n,
                *fuzzer.mostly(fuzzer.near(PARIS, 100 + n), *_EDGE_CASE_COORDINATES),
                random_station_id(),
            )
            for n in range(30)
        ],
        "street_edges": [
            (
                n,
                random_node_id(),
                random_node_id(),
                random_length(),
                fuzzer.choice([True, False, None]),
            )
            for n in range(90)
        ],
        "street_air": _generate_air_tables(fuzzer)["air_snapshots"][:20],
        "route_requests": [make_route_request(request_id) for request_id in range(60)],
    }
