"""Regression of pollutant levels on weather, and prediction of pollution episodes."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.domain import CITIES, EPISODE_THRESHOLDS, City
from citylake.functions.numbers import has_multiple_values
from citylake.models.learning import clip, split_by_time, predict_probability
from citylake.operators.frames import filter_not_null

STANDARD_PRESSURE_HPA = 1013

_PREDICTORS = ("temperature", "wind", "pressure")
# Below this correlation matrix determinant, predictors are collinear up to rounding error.
_MIN_DETERMINANT = 1e-11


def fit_weather_regression(readings: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit an OLS regression on temperature, wind and pressure for each city and pollutant.

    ``readings`` must already be joined with weather. Pressure is measured relative to 1013 hPa.
    A single aggregation computes the means and covariances of all groups, and each group's three
    normal equations are solved with Cramer's rule in its result row. The fit is null with fewer
    than ``min_rows`` readings, or if a predictor is constant or collinear with the others.
    """
    observations = filter_not_null(readings, "weather_time").withColumns(
        {
            "wind": F.col("wind_speed"),
            "pressure": F.col("pressure") - STANDARD_PRESSURE_HPA,
        }
    )
    variables = (*_PREDICTORS, "value")
    pairs = list(combinations_with_replacement(variables, 2))
    moments = observations.groupBy("city", "pollutant").agg(
        F.count("*").alias("n"),
        *[F.avg(name).alias(f"mean_{name}") for name in variables],
        *[has_multiple_values(name).alias(f"varies_{name}") for name in variables],
        *[F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in pairs],
    )

    def covariances(x: str) -> list[Column]:
        return [
            F.col(f"{x}_{y}" if (x, y) in pairs else f"{y}_{x}") for y in _PREDICTORS
        ]

    matrix = [covariances(name) for name in _PREDICTORS]
    target_cov = covariances("value")
    determinant = _determinant(*matrix)
    is_solvable = (
        (F.col("n") >= min_rows)
        & F.least(*[f"varies_{name}" for name in _PREDICTORS])
        & (determinant > matrix[0][0] * matrix[1][1] * matrix[2][2] * _MIN_DETERMINANT)
    )
    coefficients = {
        f"coef_{name}": F.when(
            is_solvable,
            _determinant(*matrix[:i], target_cov, *matrix[i + 1 :]) / determinant,
        )
        for i, name in enumerate(_PREDICTORS)
    }
    slopes = [F.col(name) for name in coefficients]
    intercept = F.col("mean_value") - _dot(
        slopes, [F.col(f"mean_{x}") for x in _PREDICTORS]
    )
    r2 = F.when(
        F.col("varies_value"), F.try_divide(_dot(slopes, target_cov), "value_value")
    )
    return moments.withColumns(coefficients).select(
        "city", "pollutant", "n", intercept.alias("intercept"), *slopes, r2.alias("r2")
    )


def predict_episodes(
    daily_air: DataFrame,
    daily_weather: DataFrame,
    start: date,
    cities: Sequence[City] = CITIES,
) -> DataFrame:
    """Return the episode label and predicted probability for each city-day from ``start`` on.

    The features are the city, the day's observed weather (a proxy for a forecast), and the previous
    day's highest ratio of pollutant mean to episode threshold. Same-day air readings are excluded
    to avoid target leakage.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    max_ratio = F.greatest(
        *[F.col(f"avg_{code}") / limit for code, limit in EPISODE_THRESHOLDS.items()]
    )
    is_consecutive = F.datediff("date", F.lag("date").over(city_window)) == 1
    examples = (
        daily_air.withColumn(
            "last_load", F.when(is_consecutive, F.lag(max_ratio).over(city_window))
        )
        .withColumnRenamed("pollution_episode_flag", "actual")
        .join(
            filter_not_null(daily_weather, "avg_temperature", "avg_wind_speed"),
            ["city", "date"],
        )
    )
    features = [
        F.log1p(clip("avg_wind_speed", 0, 30)),
        clip("avg_temperature", -15, 40),
        clip(F.coalesce("avg_pressure", F.lit(STANDARD_PRESSURE_HPA)), 960, 1060),
        F.col("is_rainy"),
        F.log(clip(F.coalesce("last_load", F.lit(1)), 0.25, 4)),
        *[F.col("city") == city.name for city in cities],
    ]
    train_df, test_df = split_by_time(
        examples, ["city", "date", "actual"], features, F.col("date"), start
    )
    return predict_probability(train_df, test_df, penalty=0.05)


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return left[0] * right[0] + left[1] * right[1] + left[2] * right[2]


def _determinant(
    a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
) -> Column:
    return _dot(
        a,
        [
            b[1] * c[2] - b[2] * c[1],
            b[2] * c[0] - b[0] * c[2],
            b[0] * c[1] - b[1] * c[0],
        ],
    )
