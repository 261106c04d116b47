"""Test approximate aggregates and ML models on the sample data against exact values and baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citylake import schemas
from citylake.models import bikes as bike_models
from citylake.models import pollution
from citylake.models.fog import predict_fog
from citylake.queries import (
    air,
    air_sql,
    bikes,
    bikes_sql,
    cross_sql,
    inputs,
    models,
    weather,
    weather_sql,
)
from tests.helpers import (
    assert_same_table,
    create_df,
    collect_ordered,
    run_sql,
    utc,
    values,
)

TIMESTAMPED_READINGS_SQL = f"""
    FROM ({bikes_sql.RATED_READINGS}) WHERE station_id IS NOT NULL AND timestamp IS NOT NULL"""


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


def assert_quantiles(
    estimates,
    readings: pd.DataFrame,
    count_col: str,
    quantiles: dict,
    rank_error: float,
):
    group_keys = [name for name in readings.columns if name != "value"]
    groups = {key: rows["value"] for key, rows in readings.groupby(group_keys)}
    estimates = estimates.toArrow().to_pylist()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[tuple(row[key] for key in group_keys)]
        assert row[count_col] == len(group)
        for name, quantile in quantiles.items():
            assert (group == row[name]).any()
            assert (group < row[name]).mean() <= quantile + rank_error
            assert (group <= row[name]).mean() >= quantile - rank_error


def test_temperature_normals_are_within_rank_error(spark, tables):
    sql = f"""SELECT station_id, month(timestamp) AS month, temperature AS value
              FROM ({weather_sql.WEATHER_SILVER}) WHERE temperature IS NOT NULL"""
    estimates = weather.approx_temperature_normals(spark, tables)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    assert_quantiles(
        estimates, run_sql(tables, sql).to_pandas(), "nb_mesures", quantiles, 0.01
    )


def test_pollutant_percentiles_are_within_rank_error(spark, tables):
    sql = f"""SELECT city, pollutant, unnest([strftime(timestamp, '%Y-%m'), 'all']) AS period, value
              FROM ({air_sql.AIR_SILVER})"""
    estimates = air.approx_pollutant_percentiles(spark, tables)
    quantiles = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
    readings = run_sql(tables, sql).to_pandas()
    assert_quantiles(estimates, readings, "measurement_count", quantiles, 0.005)


def test_approx_active_stations_are_close_to_exact_counts(spark, tables):
    sql = f"""
        SELECT ville, period, count(*), count(DISTINCT station_id),
               count(DISTINCT station_id) FILTER (state <> 'normal')
        FROM (SELECT *, unnest([timestamp::DATE::VARCHAR, strftime(timestamp, '%Y-%m'), 'all'])
                        AS period
              {TIMESTAMPED_READINGS_SQL} AND ville IS NOT NULL) GROUP BY ALL ORDER BY ALL"""
    exact_rows = [tuple(row.values()) for row in run_sql(tables, sql).to_pylist()]
    for estimate, expected in zip(
        values(bikes.approx_active_stations(spark, tables)), exact_rows, strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
        assert (estimate[4] == 0) == (expected[4] == 0)


def test_regression_matches_numpy(spark, tables):
    sql = f"FROM ({cross_sql.AIR_READINGS_WITH_WEATHER}) WHERE weather_time IS NOT NULL"
    groups = run_sql(tables, sql).to_pandas().groupby(["city", "pollutant"])
    fits = values(models.pollution_weather_regression(spark, tables))
    for fit, (key, rows) in zip(fits, groups, strict=True):
        design_matrix = np.c_[
            np.ones(len(rows)), rows.temperature, rows.wind_speed, rows.pressure - 1013
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rows.value)
        r2 = 1 - rss / (rows.value.var(ddof=0) * len(rows))
        assert fit[:3] == (*key, len(rows))
        assert fit[3:] == pytest.approx((*coefficients, r2), rel=1e-8, abs=1e-9)


def test_regression_returns_null_for_degenerate_fits(spark):
    row_generators = {
        "constant predictor": lambda n: (n, n * n, 1013.1, n),
        "constant value": lambda n: (n, n * n, 1000 + n % 3, 0.1),
        "dependent predictor": lambda n: (
            n / 10,
            n * n / 7,
            1000 + n / 10 - 3 * n * n / 7,
            n,
        ),
        "few rows": lambda n: (n, n * n, 1000 + n % 3, n),
    }
    rows = [
        (name, "o3", utc("2025-01-01"), *generate_row(n))
        for name, generate_row in row_generators.items()
        for n in range(9 if name == "few rows" else 30)
    ]
    schema = """city string, pollutant string, weather_time timestamp,
                temperature double, wind_speed double, pressure double, value double"""
    fits = pollution.fit_weather_regression(
        create_df(spark, schema, rows).repartition(4)
    )
    assert values(fits, "city", "intercept", "coef_wind", "r2") == [
        ("constant predictor", None, None, None),
        ("constant value", pytest.approx(0.1), pytest.approx(0), None),
        ("dependent predictor", None, None, None),
        ("few rows", None, None, None),
    ]


def test_fog_model_meets_auc_threshold_on_holdout_year(spark, tables):
    predictions_df = models.fog_model(spark, tables)
    sql = f"""SELECT source_file, station_id, timestamp, visibility < 1000 AS actual
              FROM ({weather_sql.WEATHER_SILVER})
              WHERE temperature + wind_speed + pressure + visibility IS NOT NULL
                AND year(timestamp) >= 2025"""
    assert_same_table(predictions_df.drop("probability"), run_sql(tables, sql))
    rows = predictions_df.toArrow().to_pandas()
    n_pos = rows.actual.sum()
    n_neg = (~rows.actual).sum()
    auc = (rows.probability.rank()[rows.actual].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.85 and rows.probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("past", "chance"), [([], None), ([5000, 6000], 0), ([100, 200], 1)]
)
def test_fog_model_handles_empty_or_single_class_training_data(spark, past, chance):
    features = {"temperature": 5.0, "wind_speed": 1.0, "pressure": 1020.0}
    days = [("2024-01-01", visibility) for visibility in past] + [("2025-01-01", 500)]
    rows = [
        {**features, "timestamp": utc(day), "visibility": visibility}
        for day, visibility in days
    ]
    predictions_df = predict_fog(
        create_df(spark, schemas.SILVER_WEATHER, rows), date(2025, 1, 1)
    )
    assert collect_ordered(predictions_df, "probability") == [chance]


def test_episode_model_beats_base_rate_without_same_day_leakage(spark, tables):
    air_daily_df = spark.createDataFrame(run_sql(tables, air_sql.AIR_GOLD_DAILY))
    weather_daily_df = spark.createDataFrame(
        run_sql(tables, weather_sql.WEATHER_CITY_DAILY)
    )
    labeled_df = air_daily_df.join(
        weather_daily_df.dropna(subset=["avg_temperature", "avg_wind_speed"]),
        ["city", "date"],
    )
    labeled_df = labeled_df.select(
        "city", "date", F.col("pollution_episode_flag").alias("actual")
    )
    is_train = F.col("date") < models.FORECAST_START

    predictions_df = pollution.predict_episodes(
        air_daily_df, weather_daily_df, models.FORECAST_START
    )
    assert_same_table(predictions_df.drop("probability"), labeled_df.where(~is_train))
    rows = predictions_df.toArrow().to_pandas()
    base_rate = np.mean(collect_ordered(labeled_df.where(is_train), "actual"))
    assert ((rows.probability - rows.actual) ** 2).mean() < (
        (base_rate - rows.actual) ** 2
    ).mean()

    is_target_day = F.col("date") == rows.date.mode()[0]
    perturbed_df = air_daily_df.withColumn(
        "avg_pm25", F.when(is_target_day, 900.0).otherwise(F.col("avg_pm25"))
    )
    rerun_df = pollution.predict_episodes(
        perturbed_df, weather_daily_df, models.FORECAST_START
    )
    assert_same_table(
        rerun_df.where(is_target_day), predictions_df.where(is_target_day)
    )


def test_fill_rate_forecast_beats_previous_hour_baseline_without_leakage(spark, tables):
    sql = f"""
        WITH hours AS (SELECT station_id, date_trunc('hour', timestamp) AS hour_start,
                              avg(taux_utilisation) AS fill {TIMESTAMPED_READINGS_SQL} GROUP BY ALL)
        SELECT station_id, b.hour_start, a.fill AS previous, b.fill AS actual
        FROM hours AS a JOIN hours AS b USING (station_id)
        WHERE b.hour_start = a.hour_start + INTERVAL 1 HOUR AND b.hour_start >= '2025-10-01'"""
    predictions_df = models.bike_fill_forecast(spark, tables)
    assert_same_table(predictions_df.drop("predicted"), run_sql(tables, sql))
    rows = predictions_df.toArrow().to_pandas()
    errors = [
        np.linalg.norm(rows[column] - rows.actual)
        for column in ("predicted", "previous")
    ]
    assert errors[0] <= 0.95 * errors[1] and rows.predicted.between(0, 1).all()

    hour = rows.hour_start.mode()[0].to_pydatetime()
    perturbed_rate = F.when(F.col("timestamp") >= hour, 1.0).otherwise(
        F.col("taux_utilisation")
    )
    perturbed_df = inputs.bikes(spark, tables).withColumn(
        "taux_utilisation", perturbed_rate
    )
    weather_daily_df = weather.weather_city_daily(spark, tables)
    rerun_df = bike_models.predict_fill_rate(
        perturbed_df, weather_daily_df, models.FORECAST_START
    )
    assert_same_table(
        *[
            df.where(F.col("hour_start") == hour).drop("actual")
            for df in (rerun_df, predictions_df)
        ]
    )


def test_station_clusters_explain_most_profile_variance(spark, tables):
    sql = f"SELECT station_id, hour(timestamp) AS hour, taux_utilisation AS rate {TIMESTAMPED_READINGS_SQL}"
    readings = run_sql(tables, sql).to_pandas()
    means = readings.groupby("station_id").rate.mean()
    profiles = (
        readings.pivot_table("rate", "hour", "station_id")
        .reindex(range(24))
        .fillna(means)
        .T
    )
    actual = models.bike_station_profiles(spark, tables).toArrow().to_pandas()
    actual = actual.set_index("station_id").sort_index()

    distances = np.linalg.norm(
        profiles - profiles.groupby(actual.cluster).transform("mean"), axis=1
    )
    np.testing.assert_allclose(actual.taux_moyen, means)
    np.testing.assert_allclose(actual.distance, distances, atol=1e-9)
    assert set(actual.cluster) == {0, 1, 2, 3}
    assert (distances**2).sum() <= 0.3 * ((profiles - profiles.mean()) ** 2).sum().sum()
