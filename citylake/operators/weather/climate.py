"""Temperature anomalies, seasonal statistics, normals and extreme days from Silver weather data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.numbers import SCALE_TENTHS, to_fixed_point, fixed_point_mean
from citylake.functions.times import utc_date
from citylake.operators.correlation import listwise_correlation
from citylake.operators.frames import explode_variants, filter_not_null
from citylake.operators.runs import find_consecutive_day_runs

# Seasons of three months each, starting with December.
SEASONS = ("Hiver", "Printemps", "Été", "Automne")

# Thresholds for classifying a day as extreme.
FROST_BELOW_C = 0
HEAT_ABOVE_C = 35
STORM_ABOVE_MS = 20
HEAVY_RAIN_ABOVE_MM = 20
FOG_BELOW_M = 1000
EXTREME_KINDS = ("gel", "canicule", "tempete", "fortes_pluies", "brouillard")

CORRELATED_MEASURES = ("temperature", "wind_speed", "pressure", "visibility")


def flag_temperature_outliers(weather: DataFrame, k: float = 2) -> DataFrame:
    """Flag each temperature more than ``k`` standard deviations from its calendar month's mean.

    The baseline is computed across all stations and years. It has at most twelve rows, so it is
    broadcast to avoid shuffling the readings by month.
    """
    readings = filter_not_null(weather, "temperature").select(
        "source_file", "station_id", "timestamp", "temperature", _month().alias("month")
    )
    baseline = readings.groupBy("month").agg(
        fixed_point_mean("temperature", SCALE_TENTHS).alias("month_mean"),
        (
            F.stddev_samp(to_fixed_point("temperature", SCALE_TENTHS)) / SCALE_TENTHS
        ).alias("month_std"),
    )
    return readings.join(F.broadcast(baseline), "month").select(
        *readings.columns,
        "month_mean",
        "month_std",
        _is_outlier(k).alias("anomalie_temp"),
    )


def _is_outlier(k: float) -> Column:
    # The tolerance stops floating-point error from flagging a reading exactly at the threshold.
    threshold = F.col("month_std") * k + 1e-11
    return F.coalesce(
        F.abs(F.col("temperature") - F.col("month_mean")) > threshold, F.lit(False)
    )


def temperature_anomalies(weather: DataFrame, k: float = 2) -> DataFrame:
    """Return the count, min, max and mean of temperature outliers by year and month."""
    return (
        flag_temperature_outliers(weather, k)
        .filter("anomalie_temp")
        .groupBy(_year().alias("year"), "month")
        .agg(
            F.count("*").alias("nb_anomalies"),
            F.min("temperature").alias("temp_min"),
            F.max("temperature").alias("temp_max"),
            fixed_point_mean("temperature", SCALE_TENTHS).alias("temp_moy"),
        )
    )


def weather_correlation(weather: DataFrame) -> DataFrame:
    """Correlate temperature, wind speed, pressure and visibility, using listwise deletion."""
    return listwise_correlation(weather, CORRELATED_MEASURES)


def seasonal_temperature(weather: DataFrame) -> DataFrame:
    """Aggregate temperatures by year and season; December stays in its own calendar year."""
    season = F.get(F.lit(list(SEASONS)), (_month() % 12 / 3).cast("int"))
    return (
        filter_not_null(weather, "temperature")
        .groupBy(_year().alias("year"), season.alias("saison"))
        .agg(
            fixed_point_mean("temperature", SCALE_TENTHS).alias("temp_moyenne"),
            F.min("temperature").alias("temp_min"),
            F.max("temperature").alias("temp_max"),
            F.count("*").alias("nb_mesures"),
        )
    )


def temperature_normals(weather: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each station's 5th, 50th and 95th temperature percentiles by calendar month.

    Unlike a mean, percentiles are robust to sensor spikes. They are approximated with mergeable
    sketches that have a relative rank error of ``1 / accuracy``.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx("temperature", list(quantiles.values()), accuracy)
    return (
        filter_not_null(weather, "temperature")
        .groupBy("station_id", _month().alias("month"))
        .agg(
            F.count("*").alias("nb_mesures"),
            *[
                F.get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def extreme_days(weather: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the days with frost, heat, storm, heavy rain or fog.

    By default all stations are aggregated together, so precipitation is summed nationwide. Pass
    ``by=["station_id"]`` to evaluate each station separately.
    """
    total_precip = (
        F.coalesce(F.sum(to_fixed_point("precipitation", SCALE_TENTHS)), F.lit(0))
        / SCALE_TENTHS
    )
    daily_stats = weather.groupBy(*by, utc_date("timestamp").alias("date")).agg(
        F.max("temperature").alias("temp_max"),
        F.min("temperature").alias("temp_min"),
        F.max("wind_speed").alias("vent_max"),
        total_precip.alias("precip_total"),
        F.min("visibility").alias("visibilite_min"),
    )
    flags = {
        "gel": F.col("temp_min") < FROST_BELOW_C,
        "canicule": F.col("temp_max") > HEAT_ABOVE_C,
        "tempete": F.col("vent_max") > STORM_ABOVE_MS,
        "fortes_pluies": F.col("precip_total") > HEAVY_RAIN_ABOVE_MM,
        "brouillard": F.col("visibilite_min") < FOG_BELOW_M,
    }
    return (
        daily_stats.withColumns(
            {kind: F.coalesce(flag, F.lit(False)) for kind, flag in flags.items()}
        )
        .withColumn("jour_extreme", F.greatest(*EXTREME_KINDS))
        .filter("jour_extreme")
    )


def weather_spells(station_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive extreme days per station and kind."""
    unpivoted_flags = explode_variants(
        [{"kind": kind, "holds": F.col(kind)} for kind in EXTREME_KINDS]
    )
    daily_flags = station_days.select(
        "station_id", "date", "temp_min", "temp_max", unpivoted_flags
    )
    spells = find_consecutive_day_runs(
        daily_flags.filter("holds"),
        ["station_id", "kind"],
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
    )
    return spells.filter(F.col("day_count") >= min_days)


def _year() -> Column:
    return F.year(utc_date("timestamp"))


def _month() -> Column:
    return F.month(utc_date("timestamp"))
