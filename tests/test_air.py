from datetime import date

import pytest

from citylake import schemas
from citylake.operators.air import levels, report
from citylake.operators.air.clean import AirValidationRules, check_air, clean_air
from tests.helpers import (
    LYON,
    air_document,
    create_df,
    collect_ordered,
    collect_single_row,
    sensor,
    air_site,
    utc,
    values,
)


def make_snapshots_df(spark, *sensors):
    return create_df(spark, "air_snapshots", [air_document(air_site(*sensors))])


def compute_air_quality_index(spark, *daily_averages):
    rows = [
        {
            "city": "paris",
            "date": date(2025, 1, day),
            "pollution_episode_flag": False,
            **averages,
        }
        for day, averages in enumerate(daily_averages, 1)
    ]
    return report.air_quality_index(create_df(spark, schemas.AIR_DAILY, rows))


def test_pollutants_match_by_substring_unless_exact_names_is_set(spark):
    raw_df = make_snapshots_df(
        spark, *[sensor(name=n) for n in ("PM2.5", "O3 ", "co2", "no3", "pm1.0", "NO₂")]
    )
    assert collect_ordered(check_air(raw_df), "pollutant") == [
        "pm25",
        "o3",
        "co",
        "o3",
        "pm10",
        None,
    ]
    exact_match_df = check_air(raw_df, AirValidationRules(exact_names=True))
    assert collect_ordered(exact_match_df, "pollutant") == [
        "pm25",
        "o3",
        None,
        None,
        None,
        None,
    ]


def test_value_range_is_inclusive_and_configurable(spark):
    raw_df = make_snapshots_df(
        spark, *map(sensor, ("0", "1000", "-0.01", "1000.01", "NaN")), None
    )
    expected = [
        "valid",
        "valid",
        "out_of_range",
        "out_of_range",
        "no_value",
        "no_pollutant",
    ]
    assert collect_ordered(check_air(raw_df), "status") == expected
    assert (
        collect_ordered(
            check_air(raw_df, AirValidationRules(highest_value=5000)), "status"
        )[3]
        == "valid"
    )


def test_timestamps_truncate_to_seconds_or_fall_back_to_folder_date(spark):
    raw_df = make_snapshots_df(
        spark, sensor(time="2024-01-01T00:30:00.999+02:00"), sensor(time="pending")
    )
    assert collect_ordered(check_air(raw_df), "timestamp") == [
        utc("2023-12-31 22:30"),
        utc("2025-01-16"),
    ]


def test_deduplicates_readings_per_file_after_dropping_invalid_ones(spark):
    unlocated_site = air_site(sensor("1"), at=(0.0, 0.0))
    invalid_site = air_site(sensor("-1"))
    files = [
        air_document(
            unlocated_site,
            invalid_site,
            None,
            air_site(sensor("3"), at=LYON),
            air_site(sensor("4")),
            name="a",
        ),
        air_document(air_site(sensor("5"), at=(0.0, 0.0), locality="Lille"), name="b"),
    ]
    raw_df = create_df(spark, "air_snapshots", files)
    actual = values(clean_air(raw_df), "value", "site_no", "city", "latitude")
    assert actual == [(3, 3, "lyon", LYON[0]), (5, 0, "lille", 0)]
    assert values(clean_air(raw_df, scope="global"), "value") == [3]


@pytest.mark.parametrize(
    ("name", "readings", "is_episode"),
    [
        ("pm25", ["0.1", "44.7", "0.2"], False),
        ("pm25", ["10", "20.2"], True),
        ("o3", ["900"], False),
    ],
)
def test_episode_requires_mean_strictly_above_threshold(
    spark, name, readings, is_episode
):
    raw_df = make_snapshots_df(
        spark, *[sensor(value, name, sensor_id=value) for value in readings]
    )
    assert (
        collect_single_row(levels.air_daily(clean_air(raw_df)))[
            "pollution_episode_flag"
        ]
        is is_episode
    )


def test_rolling_window_is_measured_in_clock_hours(spark):
    readings = {
        "2025-01-16T00:59:00Z": "30",
        "2025-01-16T23:00:00Z": "10",
        "2025-01-17T00:00:00Z": "20",
    }
    air_df = clean_air(
        make_snapshots_df(
            spark, *[sensor(value, time=time) for time, value in readings.items()]
        )
    )
    means_df = levels.rolling_means(air_df).orderBy("hour_start")
    assert collect_ordered(
        means_df, "rolling_mean", "hours_covered", "threshold_exceeded"
    ) == [
        (30, 1, True),
        (20, 2, True),
        (15, 2, False),
    ]


def test_aqi_is_max_ratio_rounded_half_to_even(spark):
    averages = {
        "avg_pm25": 18.0,
        "avg_pm10": 30.0,
        "avg_no2": 20.0,
        "avg_o3": 50.0,
        "avg_co": 400.0,
    }
    aqi_df = compute_air_quality_index(
        spark, averages, {"avg_o3": 150.15}, {"avg_o3": 150.25}, {"avg_pm25": 1.5225}
    )
    assert collect_ordered(aqi_df, *[f"{name}_ratio" for name in averages])[0] == (
        120,
        66.7,
        80,
        50,
        10,
    )
    assert collect_ordered(aqi_df, "aqi_score") == [120, 150.2, 150.2, 10.2]


def test_marker_size_is_clipped_and_null_for_null_level(spark):
    points_df = report.map_points(
        compute_air_quality_index(spark, *[{"avg_pm25": v} for v in (18.0, 60.0, None)])
    )
    assert collect_ordered(points_df.filter("polluant = 'PM2.5'"), "taille") == [
        56,
        80,
        None,
    ]


def test_zscores_of_varying_constant_and_single_value_pollutants(spark):
    daily_averages = [
        {"avg_pm25": v, "avg_no2": 0.1, "avg_co": 1.0 if v == 10 else None}
        for v in (10, 20, 30)
    ]
    scores = collect_ordered(
        report.pollutant_zscores(compute_air_quality_index(spark, *daily_averages)),
        "z_pm25",
        "z_no2",
        "z_co",
    )
    assert scores == [(pytest.approx(z), 0, None) for z in (-1, 0, 1)]


def test_reports_are_sorted_with_deterministic_tie_breaks(spark):
    aqi_df = compute_air_quality_index(
        spark, {"avg_o3": 50.0}, {"avg_o3": 90.0}, {"avg_o3": 90.0}, {"avg_no2": 1.0}
    )

    def collect_days(df):
        return [day.day for day in collect_ordered(df, "date")]

    assert collect_days(report.aqi_ranking(aqi_df)) == [4, 1, 2, 3]
    assert collect_days(report.aqi_summary(aqi_df)) == [2, 3, 1, 4]
    assert collect_days(report.pollutant_levels(aqi_df))[:8] == [4, 1, 2, 3, 2, 3, 1, 4]
    assert collect_days(report.worst_day_per_city(aqi_df)) == [2]


def test_dominant_pollutant_tie_resolves_to_first_listed(spark):
    aqi_df = compute_air_quality_index(
        spark, {"avg_pm10": 45.0, "avg_no2": 25.0, "avg_co": 100.0}
    )
    assert values(report.dominant_pollutant(aqi_df)) == [("paris", "pm10", 100, 1)]
