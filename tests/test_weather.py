from datetime import date

import pytest

from citylake import schemas
from citylake.operators.weather import climate, report, rollups, stations
from citylake.operators.weather.clean import clean_weather, decode_weather
from tests.helpers import (
    LYON,
    PARIS,
    create_df,
    collect_ordered,
    with_row_numbers,
    collect_single_row,
    utc,
    values,
    weather_row,
)


def silver(spark, *readings):
    """Build a silver weather DataFrame from (timestamp, measures) pairs."""
    rows = [
        {"station_id": "1", "timestamp": utc(timestamp), **measures}
        for timestamp, measures in readings
    ]
    return create_df(spark, schemas.SILVER_WEATHER, rows)


@pytest.mark.parametrize(
    ("field", "measures", "cases"),
    [
        (
            "tmp",
            ["temperature"],
            {"+0234,1": 23.4, "-0050,1": -5, "+9999,9": None, "-9999,1": -999.9},
        ),
        (
            "tmp",
            ["temperature"],
            {" +12 ,1": 1.2, "12": 1.2, "1.5,1": None, "0000000012,1": None},
        ),
        (
            "wnd",
            ["wind_direction", "wind_speed"],
            {
                "270,1,N,0051,1": (270, 5.1),
                "999,9,C,0000,1": (None, 0),
                "270,1,N,9999,9": (270, None),
                "270,1": (None, None),
                "VRB,1,V,0051,1": (None, None),
            },
        ),
        ("slp", ["pressure"], {"10132,1": 1013.2, "99999,9": None}),
        (
            "aa1",
            ["precipitation"],
            {"06,0025,9,1": 2.5, "XX,0025": 2.5, "01,9999,9,9": None},
        ),
        ("vis", ["visibility"], {"000800,1,9,9": 800, "999999,9,9,9": None, "": None}),
    ],
)
def test_packed_fields_are_decoded(spark, field, measures, cases):
    raw_df = create_df(
        spark, "weather_obs", [{field: packed_value} for packed_value in cases]
    )
    assert collect_ordered(decode_weather(raw_df), *measures) == list(cases.values())


def test_deduplication_keeps_first_valid_row_even_with_null_measures(spark):
    rows = [
        weather_row("2024-01-15T07:00:00+01:00"),
        weather_row("2024-01-15T06:00:00", tmp="+0100,1"),
        weather_row("2024-01-15T06:00:00", tmp="+0200,1", source_file="2025/late.csv"),
        weather_row("2024-02-30T06:00:00"),
        weather_row(station=""),
    ]
    cleaned_df = clean_weather(
        create_df(spark, "weather_obs", with_row_numbers(rows)[::-1])
    )
    assert values(cleaned_df, "station_id", "temperature") == [
        ("07149099999", None),
        ("07149099999", 20),
    ]


def test_anomalies_include_outliers_but_not_single_reading_or_zero_variance_months(
    spark,
):
    january_readings = [("2024-01-05", {"temperature": t}) for t in [10.0] * 9 + [30.0]]
    other_readings = [("2024-02-05", {"temperature": 50.0})] + [
        ("2024-03-05", {"temperature": 0.1})
    ] * 3
    weather_df = silver(spark, *january_readings, *other_readings)
    assert values(climate.temperature_anomalies(weather_df)) == [
        (2024, 1, 1, 30, 30, 30)
    ]
    baselines_df = climate.flag_temperature_outliers(weather_df).select(
        "month", "month_mean", "month_std"
    )
    expected = [(1, 12, pytest.approx(6.3246, abs=1e-4)), (2, 50, None), (3, 0.1, 0)]
    assert values(baselines_df.distinct()) == expected


def test_seasonal_trend_keeps_december_in_its_calendar_year_and_sorts_chronologically(
    spark,
):
    days = ["2024-10-01", "2024-07-01", "2024-01-15", "2023-12-15"]
    seasonal_df = climate.seasonal_temperature(
        silver(spark, *[(d, {"temperature": 1.0}) for d in days])
    )
    assert collect_ordered(
        report.seasonal_trend(seasonal_df), "rank_no", "year", "saison"
    ) == [
        (1, 2023, "Hiver"),
        (2, 2024, "Hiver"),
        (3, 2024, "Ete"),
        (4, 2024, "Automne"),
    ]


def test_extreme_day_thresholds_are_exclusive(spark):
    thresholds = {"temperature": 35.0, "wind_speed": 20.0, "visibility": 1000}
    light_rain_readings = [
        ("2024-01-01", {"precipitation": 0.1, "temperature": 0.0})
    ] * 200
    assert climate.extreme_days(
        silver(spark, ("2024-01-01", thresholds), *light_rain_readings)
    ).isEmpty()


def test_precipitation_is_summed_across_stations_unless_grouped_by_station(spark):
    weather_df = silver(
        spark, *[("2024-01-01", {"precipitation": 11.0, "station_id": s}) for s in "ab"]
    )
    assert values(
        climate.extreme_days(weather_df), "precip_total", "fortes_pluies", "gel"
    ) == [(22, True, False)]
    assert climate.extreme_days(weather_df, by=["station_id"]).isEmpty()


def test_weather_spells_span_year_boundary_and_end_at_date_gap(spark):
    days = ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-03", "2024-01-04"]
    weather_df = silver(spark, *[(day, {"temperature": -1.0}) for day in days])
    spells_df = climate.weather_spells(
        climate.extreme_days(weather_df, by=["station_id"])
    )
    assert values(spells_df) == [
        ("1", "gel", date(2023, 12, 30), date(2024, 1, 1), 3, -1, -1)
    ]


def test_manifest_has_one_row_per_station_and_year_for_selected_country(spark):
    catalog_rows = [
        ("71490", "99999", "A", "FR "),
        ("071490", "99999", "A", "FR"),
        ("1", "2", "B", "fr"),
    ]
    french_stations_df = stations.select_country_stations(
        create_df(spark, "station_catalog", catalog_rows)
    )
    ingested_files_df = create_df(
        spark, "source_file string", [("2024/07149099999.csv",)] * 2
    )
    assert values(
        stations.build_fetch_manifest(
            french_stations_df, [2024, 2025], ingested_files_df
        )
    ) == [
        ("071490-99999", 2024, "2024/07149099999.csv", True),
        ("071490-99999", 2025, "2025/07149099999.csv", False),
    ]


def test_relocated_station_maps_to_nearest_city_across_all_locations(spark):
    catalog_rows = [
        ("1", "2", "A", "FR", 48.9, 2.4),
        ("1", "2", "A", "FR", *LYON),
        ("1", "2", "A", "FR"),
    ]
    station_cities_df = stations.map_stations_to_cities(
        create_df(spark, "station_catalog", catalog_rows)
    )
    assert values(station_cities_df) == [("00000100002", "lyon", 0)]


def test_station_prefilter_applies_only_up_to_max_stations(spark):
    raw_df = create_df(
        spark, "weather_obs", [weather_row(station=station_id) for station_id in "abc"]
    )
    target_stations_df = create_df(spark, "station_id string", [("a",), ("b",)])
    assert values(
        stations.skip_other_stations(raw_df, target_stations_df), "station"
    ) == ["a", "b"]
    assert (
        stations.skip_other_stations(raw_df, target_stations_df, max_stations=1)
        is raw_df
    )


def test_city_daily_anomaly_uses_monthly_baseline_across_all_years(spark):
    station_cities_df = stations.map_stations_to_cities(
        create_df(spark, "station_catalog", [("1", "2", "A", "FR", *PARIS)])
    )
    readings = [
        ("2023-07-01", 20.0),
        ("2024-07-01", 27.9),
        ("2024-07-01", 28.1),
        ("2024-08-01", None),
    ]
    weather_df = silver(
        spark,
        *[(d, {"temperature": t, "station_id": "00000100002"}) for d, t in readings]
    )
    daily_df = rollups.weather_city_daily(weather_df, station_cities_df)
    assert values(daily_df, "date", "temp_anomaly", "is_extreme_hot", "is_rainy") == [
        (date(2023, 7, 1), -4, False, False),
        (date(2024, 7, 1), 4, False, False),
        (date(2024, 8, 1), None, False, False),
    ]
    assert collect_single_row(
        rollups.weather_city_hourly(weather_df, station_cities_df)
        .select("is_rainy")
        .distinct()
    ) == {"is_rainy": None}
