"""Build the air-quality index (AQI) and the air report tables from the Gold air table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.domain import (
    CITIES,
    INDEX_THRESHOLDS,
    POLLUTANT_LABELS,
    POLLUTANTS,
    City,
    Thresholds,
)
from citylake.functions.numbers import decimal_mean
from citylake.functions.text import capitalized
from citylake.operators.dedup import keep_first
from citylake.operators.frames import explode_variants, filter_not_null
from citylake.operators.ranking import add_global_rank
from citylake.operators.runs import find_consecutive_day_runs

# Carbon monoxide is excluded from the bar chart and map because its scale would dwarf the others.
CHARTED_POLLUTANTS = ("pm25", "pm10", "no2", "o3")

# Map marker size: the size at level zero, the increase per multiple of the threshold, and the cap.
MARKER_MIN, MARKER_GROWTH, MARKER_MAX = 8, 40, 80

# Column headers for the published summary.
SUMMARY_HEADINGS = {
    "ville": "Ville",
    **POLLUTANT_LABELS,
    "aqi_pct": "AQI (%)",
    "episode": "Episode",
}

_MEAN_COLUMNS = tuple(f"avg_{code}" for code in POLLUTANTS)


def air_quality_index(
    daily: DataFrame, thresholds: Thresholds = INDEX_THRESHOLDS
) -> DataFrame:
    """Add each mean as a percentage of its threshold, and the highest percentage as ``aqi_score``.

    Percentages use decimal arithmetic and are rounded half to even, to one decimal place.
    """

    def ratio(code: str) -> Column:
        mean = F.col(f"avg_{code}").cast("decimal(22, 12)")
        return F.bround(mean * 100 / F.lit(Decimal(str(thresholds[code]))), 1).cast(
            "double"
        )

    ratios = {f"avg_{code}_ratio": ratio(code) for code in POLLUTANTS}
    return (
        daily.withColumn("city", F.lower(F.trim("city")))
        .withColumns({"city_label": capitalized("city"), **ratios})
        .withColumn("aqi_score", F.greatest(*ratios))
    )


def aqi_ranking(aqi_df: DataFrame) -> DataFrame:
    """Rank all city-days by ascending AQI score, with a status of ``EPISODE`` or ``OK``."""
    status = F.when(F.col("pollution_episode_flag"), "EPISODE").otherwise("OK")
    city_days = aqi_df.select(
        "city", "city_label", "date", "aqi_score", status.alias("status")
    )
    return add_global_rank(city_days, [F.asc_nulls_last("aqi_score"), "city", "date"])


def aqi_summary(aqi_df: DataFrame) -> DataFrame:
    """Rank all city-days by descending AQI score, with their pollutant means."""
    city_days = aqi_df.select(
        F.col("city_label").alias("ville"),
        "date",
        *[F.col(f"avg_{code}").alias(code) for code in POLLUTANTS],
        F.col("aqi_score").alias("aqi_pct"),
        F.when(F.col("pollution_episode_flag"), "OUI")
        .otherwise("NON")
        .alias("episode"),
    )
    return add_global_rank(city_days, [F.desc_nulls_last("aqi_pct"), "ville", "date"])


def worst_day_per_city(aqi_df: DataFrame) -> DataFrame:
    """Return each city's day with the highest AQI score, breaking ties by earliest date."""
    worst_days = keep_first(aqi_df, ["city"], [F.desc_nulls_last("aqi_score"), "date"])
    return worst_days.select(
        "city",
        "city_label",
        "date",
        "aqi_score",
        *_MEAN_COLUMNS,
        "pollution_episode_flag",
    )


def find_episode_runs(aqi_df: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive episode days, with their peak score and its date."""
    peak_sort_key = F.struct(F.negative("aqi_score"), "date")
    return find_consecutive_day_runs(
        aqi_df.filter("pollution_episode_flag"),
        ["city"],
        F.max("aqi_score").alias("peak_score"),
        F.min_by("date", peak_sort_key).alias("peak_date"),
    )


def pollutant_levels(
    aqi_df: DataFrame, thresholds: Thresholds = INDEX_THRESHOLDS
) -> DataFrame:
    """Return each city-day's charted levels and thresholds, ranked highest first by pollutant."""
    levels = _charted_levels(aqi_df, thresholds).select(
        "city_label",
        "date",
        F.concat(F.lit("avg_"), "pollutant").alias("polluant"),
        "valeur",
        "label",
        "seuil",
    )
    level_desc = F.desc_nulls_last(F.round("valeur", 9))
    return add_global_rank(levels, ["label", level_desc, "city_label", "date"])


def map_points(
    aqi_df: DataFrame,
    cities: Sequence[City] = CITIES,
    thresholds: Thresholds = INDEX_THRESHOLDS,
) -> DataFrame:
    """Return a city-centre map point per city-day and charted pollutant, sized by ``taille``."""
    centres = [
        F.when(F.col("city") == name, F.lit(coordinates))
        for name, *coordinates in cities
    ]
    centre = F.coalesce(*centres)
    size = F.col("valeur") / F.col("seuil") * MARKER_GROWTH + MARKER_MIN
    clipped = F.when(size < MARKER_MIN, MARKER_MIN).when(size > MARKER_MAX, MARKER_MAX)
    return _charted_levels(aqi_df, thresholds).select(
        "city",
        "city_label",
        "date",
        F.get(centre, 0).alias("lat"),
        F.get(centre, 1).alias("lon"),
        F.col("label").alias("polluant"),
        "valeur",
        "seuil",
        clipped.otherwise(size).alias("taille"),
    )


def threshold_profile(
    daily: DataFrame, thresholds: Thresholds = INDEX_THRESHOLDS
) -> DataFrame:
    """Return each city-day's pollutant means as unrounded percentages of their thresholds."""
    return _levels(daily, thresholds).select(
        "city", "date", "label", "pct_of_threshold"
    )


def dominant_pollutant(
    daily: DataFrame, thresholds: Thresholds = INDEX_THRESHOLDS
) -> DataFrame:
    """Return each city's pollutant with the highest mean percentage of its threshold."""
    pollutant_stats = (
        filter_not_null(_levels(daily, thresholds), "valeur")
        .groupBy("city", "pollutant")
        .agg(
            decimal_mean(F.col("pct_of_threshold")).alias("mean_pct"),
            F.count("*").alias("day_count"),
        )
    )
    tie_breaker = F.array_position(F.lit(list(POLLUTANTS)), F.col("pollutant"))
    return keep_first(
        pollutant_stats, ["city"], [F.desc(F.round("mean_pct", 10)), tie_breaker]
    )


def pollutant_zscores(daily: DataFrame) -> DataFrame:
    """Compute the z-score of each daily pollutant mean relative to all city-days.

    The global statistics come from a scalar subquery, so the city-day rows stay distributed.
    """
    aggs = [decimal_mean(F.col(name)).alias(f"{name}_centre") for name in _MEAN_COLUMNS]
    # The epsilon avoids division by zero, so a constant pollutant gets a z-score of zero.
    aggs += [
        (F.stddev_samp(name) + 1e-9).alias(f"{name}_spread") for name in _MEAN_COLUMNS
    ]
    global_stats = daily.agg(F.struct(*aggs)).scalar()

    def zscore(name: str) -> Column:
        return (F.col(name) - F.col(f"_all.{name}_centre")) / F.col(
            f"_all.{name}_spread"
        )

    zscores = [zscore(f"avg_{code}").alias(f"z_{code}") for code in POLLUTANTS]
    return daily.withColumn("_all", global_stats).select("city", "date", *zscores)


def _levels(daily: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Unpivot to one row per city-day and pollutant, keeping null means (``valeur``)."""
    pollutants = [
        {
            "pollutant": code,
            "label": label,
            "valeur": F.col(f"avg_{code}"),
            "seuil": thresholds[code],
        }
        for code, label in POLLUTANT_LABELS.items()
    ]
    percentage = F.col("valeur") / F.col("seuil") * 100
    return daily.select("*", explode_variants(pollutants)).withColumn(
        "pct_of_threshold", percentage
    )


def _charted_levels(aqi_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    return _levels(aqi_df, thresholds).filter(
        F.col("pollutant").isin(*CHARTED_POLLUTANTS)
    )
