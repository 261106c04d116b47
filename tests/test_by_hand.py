"""Tests against hand-computed results on small synthetic inputs, covering ties, boundaries and nulls."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pytest import approx

from citylake import schemas
from citylake.plans import air, weather
from citylake.queries.catalog import QUERIES
from tests.helpers import (
    LYON,
    PARIS,
    air_document,
    bike_row,
    create_df,
    collect_ordered,
    with_row_numbers,
    sensor,
    air_site,
    utc,
    values,
    weather_row,
    write_landed,
)

KM_PER_DEGREE = 6371 * math.pi / 180
NORTH_OF_PARIS = (PARIS[0] + 0.005, PARIS[1])
OFFSHORE_POINT = (44.0, -3.579)
FIRST_FILE = "date=2025-01-16/1.json"


def january_date(day: int) -> date:
    return date(2025, 1, day)


def timestamp_at(time_of_day: str):
    return utc(f"2025-01-16 {time_of_day}")


def bike_reading(
    station_id, time_of_day: str, num_bikes, day: int = 16, **fields
) -> dict:
    """Build a reading for a station with 20 docks."""
    return bike_row(
        station_id,
        f"2025-01-{day}T{time_of_day}-00Z",
        num_bikes,
        20 - num_bikes,
        **fields,
    )


def measured(value, time_of_day="10:00", day=16, name="pm25", sensor_id="1") -> dict:
    return sensor(str(value), name, f"2025-01-{day}T{time_of_day}:00Z", sensor_id)


def weather_observation(
    time_of_day: str, temperature: float, wind_speed: float, rain=None, day: int = 16
) -> dict:
    return weather_row(
        f"2025-01-{day}T{time_of_day}:00",
        tmp=f"{round(temperature * 10)},1",
        wnd=f"90,1,N,{round(wind_speed * 10)},1",
        aa1=None if rain is None else f"01,{rain},9,1",
    )


BIKE_TABLES = {
    "bike_readings": [
        bike_reading("a", "10-00", 19, station_name=None),
        bike_reading("a", "10-59", 15),
        bike_reading("a", "11-30", 19, ville=None),
        bike_reading("a", "12-00", 15),
        # Over three hours after the previous reading, so the change does not count as bike movement.
        bike_reading("a", "15-01", 1),
        bike_reading("c", "15-10", 20, at=NORTH_OF_PARIS),
        bike_reading("b", "15-20", 19, at=NORTH_OF_PARIS),
        bike_reading("d", "15-20", 20, reseau="Other"),
        bike_reading("e", "15-00", 0, at=OFFSHORE_POINT, ville="Sea"),
        bike_reading(
            "e", "15-00", 18, at=OFFSHORE_POINT, ville="Sea", source_file="z-copy.json"
        ),
        bike_reading(None, "10-00", 2, at=OFFSHORE_POINT, ville=None),
    ]
}

AIR_TABLES = {
    "air_snapshots": [
        air_document(
            air_site(
                measured(14.9, "00:00"),
                measured(15.1, "23:59"),
                measured(30, day=17),
                measured(30, day=18),
                measured(15.3, day=20),
                measured(0, name="o3", sensor_id=None),
            ),
            name="1.json",
        ),
        air_document(
            air_site(measured(30, day=17), measured(14.9, day=20)), name="2.json"
        ),
    ]
}

HOTSPOT_TABLES = {
    "air_snapshots": [
        air_document(
            *[
                air_site(
                    *[measured(level, sensor_id=f"{coords}{n}") for n in range(count)],
                    at=coords,
                )
                for coords, level, count in [
                    (PARIS, 10, 24),
                    (LYON, 10, 25),
                    (NORTH_OF_PARIS, 90, 23),
                ]
            ]
        )
    ]
}

HOURLY_TABLES = {
    "weather_obs": [
        weather_observation("10:00", 15, 3, rain=0),
        weather_observation("11:00", 22, 5.9, rain=0),
        weather_observation("11:30", 22, 5.9, rain=1),
        weather_observation("12:00", 25, 6),
    ],
    "bike_readings": [
        bike_reading("a", "09-00", 20),
        bike_reading("a", "10-00", 12),
        bike_reading("a", "11-00", 10),
        bike_reading("a", "12-30", 13),
        bike_reading("e", "09-00", 5, at=OFFSHORE_POINT, ville="Sea"),
        bike_reading("e", "10-00", 4, at=OFFSHORE_POINT, ville="Sea"),
    ],
    "air_snapshots": [
        air_document(air_site(measured(15), measured(16, "11:00"), at=NORTH_OF_PARIS))
    ],
}

# Three identical days and one outlier, 1.5 sample standard deviations from the four-day mean.
DAILY_TABLES = {
    "weather_obs": [
        *[weather_observation("10:00", 22, 3, day=day) for day in (11, 12, 13)],
        weather_observation("10:00", 25, 2.9, rain=4, day=14),
    ],
    "bike_readings": [
        bike_reading("a", "10-00", 4 if day == 14 else 8, day) for day in range(11, 15)
    ],
    "air_snapshots": [
        air_document(
            air_site(
                *[measured(15, day=day) for day in (11, 12, 13)], measured(40, day=14)
            ),
            air_site(
                measured(9, sensor_id="2"), measured(1, day=17, name="o3"), at=LYON
            ),
        )
    ],
}

REJECT_TABLES = {
    "weather_obs": [
        weather_row("x", station=""),
        weather_row("x"),
        *[weather_row()] * 2,
    ],
    "bike_readings": [
        bike_row(bikes=None, slots=None, at=(None, 2.0)),
        bike_row(bikes=None, slots=math.nan),
        bike_row(bikes=0.9, slots=None),
        bike_row(),
        bike_row(),
    ],
    "air_snapshots": [
        air_document(
            air_site(measured("x", name="so2"), at=OFFSHORE_POINT),
            air_site(
                measured("x", name="so2"), *map(measured, ["x", -1, 1000.1, 1000, 0, 5])
            ),
        )
    ],
}

# Maps each query name to (input tables, expected rows).
CASES = {
    "full_stations": (
        BIKE_TABLES,
        [
            (1, "a", "Station a", "Paris", 2, 0.95),
            (2, "b", "Station b", "Paris", 1, 0.95),
            (3, "c", "Station c", "Paris", 1, 1),
            (4, "d", "Station d", "Paris", 1, 1),
        ],
    ),
    "bike_hourly_profile": (
        BIKE_TABLES,
        [(10, 12, 0.6), (11, 19, 0.95), (12, 15, 0.75), (15, 13, 0.65)],
    ),
    "bike_daily_peaks": (BIKE_TABLES, [("Paris", january_date(16), 10, 4, 8, 0.5)]),
    "bike_shortage_zones": (
        BIKE_TABLES,
        [
            (1, 4400, -358, 1, 3, 1, 1 / 3, 1 / 3),
            (2, 4885, 235, 2, 6, 1, 1 / 6, 4.45 / 6),
        ],
    ),
    "bike_rebalancing_pairs": (
        BIKE_TABLES,
        [
            ("a", timestamp_at("15:00"), "Network", "b", 0.005 * KM_PER_DEGREE, 19),
            ("e", timestamp_at("15:00"), "Network", None, None, None),
        ],
    ),
    "stream_bike_station_status": (
        BIKE_TABLES,
        [
            ("a", timestamp_at("15:01"), "Station a", "Paris", 1, 19, "empty", 5, 1, 2),
            ("b", timestamp_at("15:20"), "Station b", "Paris", 19, 1, "full", 1, 0, 1),
            ("c", timestamp_at("15:10"), "Station c", "Paris", 20, 0, "full", 1, 0, 1),
            ("d", timestamp_at("15:20"), "Station d", "Paris", 20, 0, "full", 1, 0, 1),
            ("e", timestamp_at("15:00"), "Station e", "Sea", 0, 20, "empty", 2, 1, 0),
        ],
    ),
    "stream_bike_city_windows": (
        {
            "bike_readings": [
                bike_reading("a", "10-14", 0),
                bike_reading(None, "10-15", 20),
            ]
        },
        [
            ("Paris", timestamp_at("09:15"), 1, 1, 0, 0),
            *[
                ("Paris", timestamp_at(start), 2, 1, 1, 0.5)
                for start in ("09:30", "09:45", "10:00")
            ],
            ("Paris", timestamp_at("10:15"), 1, 0, 1, 1),
        ],
    ),
    "pollutant_daily": (
        AIR_TABLES,
        [
            ("paris", january_date(16), "o3", 0, 0, 1, False),
            ("paris", january_date(16), "pm25", 15, 15.1, 2, False),
            ("paris", january_date(17), "pm25", 30, 30, 2, True),
            ("paris", january_date(18), "pm25", 30, 30, 1, True),
            ("paris", january_date(20), "pm25", 15.1, 15.3, 2, True),
        ],
    ),
    "air_hourly_profile": (
        AIR_TABLES,
        [
            ("paris", "o3", 10, 0, 0, 1, None),
            ("paris", "pm25", 0, 14.9, 14.9, 1, 14.9 * 7 / 150.2),
            ("paris", "pm25", 10, 24.04, 30, 5, 24.04 * 7 / 150.2),
            ("paris", "pm25", 23, 15.1, 15.1, 1, 15.1 * 7 / 150.2),
        ],
    ),
    "pollution_episode_runs": (
        AIR_TABLES,
        [
            ("paris", january_date(17), january_date(18), 2, 200, january_date(17)),
            ("paris", january_date(20), january_date(20), 1, 100.7, january_date(20)),
        ],
    ),
    "stream_air_distinct_readings": (
        AIR_TABLES,
        [
            (
                "1",
                "pm25",
                utc(f"2025-01-{time}"),
                value,
                "µg/m³",
                "paris",
                FIRST_FILE,
                n,
            )
            for time, value, n in [
                ("16 00:00", 14.9, 1),
                ("16 23:59", 15.1, 1),
                ("17 10:00", 30, 2),
                ("18 10:00", 30, 1),
                ("20 10:00", 15.3, 2),
            ]
        ],
    ),
    "air_hotspot_sites": (
        HOTSPOT_TABLES,
        [
            ("pm25", 1, "lyon", *LYON, 10, 10, 25),
            ("pm25", 2, "paris", *PARIS, 10, 10, 24),
        ],
    ),
    "cross_city_hourly": (
        HOURLY_TABLES,
        [
            (
                "paris",
                timestamp_at("09:00"),
                None,
                None,
                None,
                None,
                None,
                None,
                1,
                0,
                0,
            ),
            (
                "paris",
                timestamp_at("10:00"),
                15,
                None,
                None,
                15,
                3,
                False,
                0.6,
                8,
                3600,
            ),
            (
                "paris",
                timestamp_at("11:00"),
                16,
                None,
                None,
                22,
                5.9,
                True,
                0.5,
                2,
                3600,
            ),
            (
                "paris",
                timestamp_at("12:00"),
                None,
                None,
                None,
                25,
                6,
                None,
                0.65,
                3,
                5400,
            ),
        ],
    ),
    "rain_effect_on_bikes": (HOURLY_TABLES, [("paris", 1, 1, 2, 8, -75)]),
    "pollution_effect_on_bikes": (HOURLY_TABLES, [("paris", 1, 1, 2, 8, -75)]),
    "cycling_weather_bands": (
        HOURLY_TABLES,
        [("mild", "moderate", 2, 5, 0.55), ("warm", "windy", 1, 2, 0.65)],
    ),
    "cyclist_exposure": (
        HOURLY_TABLES,
        [
            ("a", january_date(16), 10, 0.005 * KM_PER_DEGREE, 15.5, True),
            ("e", january_date(16), 1, *[None] * 3),
        ],
    ),
    "wind_dispersion_points": (
        DAILY_TABLES,
        [
            ("lyon", january_date(16), 5, 9),
            *[("paris", january_date(day), 3, 15) for day in (11, 12, 13)],
            ("paris", january_date(14), 2.9, 40),
        ],
    ),
    "condition_impact": (
        DAILY_TABLES,
        [
            ("comfort", False, 1, 1, 1, None, 0.2),
            ("comfort", True, 3, 0, 0, None, 0.4),
            ("high_pm25", False, 3, 0, 0, None, 0.4),
            ("high_pm25", True, 1, 1, 1, None, 0.2),
            ("hot", False, 4, 1, 1, None, 0.35),
            ("hot", True, 0, 0, 0, None, None),
            ("low_wind", False, 3, 0, 0, None, 0.4),
            ("low_wind", True, 1, 1, 1, None, 0.2),
            ("rain", False, 3, 0, 0, None, 0.4),
            ("rain", True, 1, 1, 1, None, 0.2),
        ],
    ),
    "strong_interaction_periods": (
        DAILY_TABLES,
        [("paris", january_date(14), january_date(14), 1, 1.5)],
    ),
    "city_coverage": (
        DAILY_TABLES,
        [
            ("air_gold_daily", "lyon", 2, 2, january_date(16), january_date(17), 2),
            ("air_gold_daily", "paris", 4, 4, january_date(11), january_date(14), 2),
            ("air_silver", "lyon", 2, 2, january_date(16), january_date(17), 2),
            ("air_silver", "paris", 4, 4, january_date(11), january_date(14), 2),
            ("bike_city_daily", "paris", 4, 4, january_date(11), january_date(14), 1),
            (
                "weather_city_daily",
                "paris",
                4,
                4,
                january_date(11),
                january_date(14),
                1,
            ),
        ],
    ),
    "rejected_rows_audit": (
        REJECT_TABLES,
        [
            *[
                ("air", outcome, 1, 1 / 8)
                for outcome in ("kept", "no_city", "no_pollutant", "no_value")
            ],
            *[("air", outcome, 2, 2 / 8) for outcome in ("out_of_range", "repeated")],
            *[
                ("bikes", outcome, 1, 0.2)
                for outcome in ("kept", "no_counts", "no_docks", "no_position")
            ],
            ("bikes", "repeated", 1, 0.2),
            *[
                ("weather", outcome, 1, 0.25)
                for outcome in ("bad_time", "kept", "no_station")
            ],
            ("weather", "repeated", 1, 0.25),
        ],
    ),
    "feed_outages": (
        {
            "bike_readings": [
                *[bike_reading("a", "10-00", 1, day) for day in (11, 12)],
                bike_reading("a", "10-01", 1, day=13),
                bike_reading("b", "10-00", 1, day=12),
                bike_reading(None, "10-00", 1, day=20),
            ],
            "air_snapshots": [air_document(air_site(measured(1, day=25)))],
        },
        [
            ("bikes", "a", utc("2025-01-12 10:00"), utc("2025-01-13 10:01"), 86_460),
            ("bikes", "b", utc("2025-01-12 10:00"), None, 86_460),
        ],
    ),
    "bike_station_history": (
        {
            "bike_readings": [
                bike_reading("a", time_of_day, 1, day, station_name=name, reseau=None)
                for day, time_of_day, name in [
                    (15, "10-00", None),
                    (16, "10-00", "Old"),
                    (16, "11-00", "old"),
                    (17, "10-00", None),
                    (17, "11-00", "Old"),
                ]
            ]
        },
        [
            (
                "a",
                1,
                "Old",
                None,
                "Paris",
                *PARIS,
                utc("2025-01-15 10:00"),
                timestamp_at("11:00"),
                2,
            ),
            (
                "a",
                2,
                "old",
                None,
                "Paris",
                *PARIS,
                timestamp_at("11:00"),
                utc("2025-01-17 11:00"),
                2,
            ),
            ("a", 3, "Old", None, "Paris", *PARIS, utc("2025-01-17 11:00"), None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    def run_query(name: str, input_dir) -> list:
        tables = {
            table: with_row_numbers(rows) for table, rows in CASES[name][0].items()
        }
        tables["station_catalog"] = [("071490", "99999", "A", "FR", *PARIS)]
        return values(QUERIES[name](spark, write_landed(input_dir, tables)))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in CASES[name][1]
    ]


def test_weather_report_tables_match_expected_rows(spark, lake):
    gold_tables = {
        "anomalies_temperature": [(2023, 12, 2), (2024, 1, 3), (2024, 12, 4)],
        "correlation_meteo_visibilite": [("temperature", 1.0, 0.5, None, -0.5)],
        "evolution_saisonniere": [
            (2024, "Automne", 9),
            (2024, "Été", 20),
            (2022, "Hiver", 1.5),
        ],
        "jours_extremes": [
            {
                "date": date(2024, 12, 31),
                "gel": True,
                "brouillard": True,
                "tempete": False,
            },
            {"date": date(2025, 1, 1), "gel": True},
        ],
    }
    for name, rows in gold_tables.items():
        lake.gold(name).overwrite(create_df(spark, schemas.GOLD[name], rows))
    weather.build_report(lake)

    expected = {
        "anomalies_by_month": [(1, 2024, 3), (12, 2023, 2), (12, 2024, 4)],
        "anomaly_calendar": [(2023, *[None] * 11, 2), (2024, 3, *[None] * 10, 4)],
        "correlation": gold_tables["correlation_meteo_visibilite"],
        "seasonal_trend": [
            (1, 2022, "Hiver", 1.5),
            (2, 2024, "Ete", 20),
            (3, 2024, "Automne", 9),
        ],
        "extreme_day_counts": [
            ("brouillard", 1),
            ("canicule", 0),
            ("fortes_pluies", 0),
            ("gel", 2),
            ("tempete", 0),
        ],
        "extreme_days_by_year": [(2024, 1, 0, 0, 0, 1), (2025, 1, 0, 0, 0, 0)],
        "overview": [
            (2022, 0, 0, 1.5, None, None, None, 0, 0, 0, 0, 0),
            (2023, 2, 1, None, None, None, None, 0, 0, 0, 0, 0),
            (2024, 7, 2, None, None, 20, 9, 1, 0, 0, 0, 1),
            (2025, 0, 0, None, None, None, None, 1, 0, 0, 0, 0),
        ],
    }
    assert {
        name: values(lake.read_report(f"weather/{name}")) for name in expected
    } == expected


def test_air_report_tables_match_expected_rows(spark, lake):
    daily_rows = [
        (january_date(1), "paris", 30.0, None, None, None, 1000.0, True),
        (january_date(2), "paris", 15.0, None, None, 200.0, None, False),
        (january_date(1), "lyon", 0.0, None, None, None, None, False),
    ]
    lake.gold(air.GOLD_TABLE).overwrite(create_df(spark, schemas.AIR_DAILY, daily_rows))
    air.build_report(lake)

    def read_report(name: str):
        return lake.read_report(f"air/{name}")

    assert collect_ordered(read_report("summary")) == [
        (1, "Paris", january_date(1), 30, None, None, None, 1000, 200, "OUI"),
        (2, "Paris", january_date(2), 15, None, None, 200, None, 200, "NON"),
        (3, "Lyon", january_date(1), 0, None, None, None, None, 0, "NON"),
    ]
    assert (
        ",".join(read_report("summary").columns[3:])
        == "PM2.5,PM10,NO2,O3,CO,AQI (%),Episode"
    )
    assert values(read_report("gauges"), "city", "date") == [
        ("lyon", january_date(1)),
        ("paris", january_date(1)),
    ]
    assert values(read_report("ranking"), "rank_no", "city", "status") == [
        (1, "lyon", "OK"),
        (2, "paris", "EPISODE"),
        (3, "paris", "OK"),
    ]
    assert values(
        read_report("level_bars").dropna(), "rank_no", "label", "valeur", "seuil"
    ) == [
        (4, "O3", 200, 100),
        *[
            (10 + offset, "PM2.5", level, 15)
            for offset, level in enumerate([30, 15, 0])
        ],
    ]
    first_day_df = read_report("radar").filter("city = 'paris' AND day(date) = 1")
    assert values(first_day_df, "label", "pct_of_threshold") == [
        ("CO", 25),
        *[(label, None) for label in ("NO2", "O3", "PM10")],
        ("PM2.5", 200),
    ]
    assert values(read_report("map").dropna(), "polluant", "taille", "lat") == [
        ("O3", 80, PARIS[0]),
        ("PM2.5", 8, LYON[0]),
        ("PM2.5", 48, PARIS[0]),
        ("PM2.5", 80, PARIS[0]),
    ]
    assert values(read_report("heat_map"), "z_pm25") == approx([-1, 0, 1])
