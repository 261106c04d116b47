"""Weather report tables derived from the Gold weather tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.operators.frames import explode_variants, union_tables
from citylake.operators.ranking import add_global_rank
from citylake.operators.weather.climate import EXTREME_KINDS, SEASONS

UNACCENTED_SEASONS = ("Hiver", "Printemps", "Ete", "Automne")


def anomalies_by_month(anomalies: DataFrame) -> DataFrame:
    """Return temperature outlier counts by month and year, in long format."""
    return anomalies.groupBy("month", "year").agg(
        F.sum("nb_anomalies").alias("nb_anomalies")
    )


def anomaly_calendar(anomalies: DataFrame) -> DataFrame:
    """Pivot outlier counts to one row per year with columns ``m01`` to ``m12`` (null if none)."""
    return (
        anomalies.withColumn("month", F.format_string("m%02d", "month"))
        .groupBy("year")
        .pivot("month", [f"m{month:02d}" for month in range(1, 13)])
        .sum("nb_anomalies")
    )


def seasonal_trend(seasons: DataFrame) -> DataFrame:
    """Return seasonal mean temperatures ranked chronologically, with unaccented season names."""
    season_index = F.array_position(F.lit(list(SEASONS)), F.col("saison")).cast("int")
    unaccented_name = F.element_at(F.lit(list(UNACCENTED_SEASONS)), season_index)
    ranked = add_global_rank(
        seasons.select("year", "saison", "temp_moyenne"), ["year", season_index]
    )
    return ranked.withColumn("saison", unaccented_name)


def extreme_day_counts(extremes: DataFrame) -> DataFrame:
    """Count extreme days by kind; a day with several flags is counted under each of them."""
    unpivoted_counts = explode_variants(
        [{"kind": kind, "nb_jours": F.col(kind)} for kind in EXTREME_KINDS]
    )
    return extremes.agg(*_extreme_day_aggregates()).select(unpivoted_counts)


def extreme_days_by_year(extremes: DataFrame) -> DataFrame:
    """Count extreme days by year, with one column per kind."""
    return extremes.groupBy(F.year("date").alias("year")).agg(
        *_extreme_day_aggregates()
    )


def yearly_overview(
    anomalies: DataFrame, seasons: DataFrame, extremes: DataFrame
) -> DataFrame:
    """Summarize anomalies, seasonal means and extreme days for each year present in any input."""
    season_means = [
        F.max(F.when(F.col("saison") == season, F.col("temp_moyenne"))).alias(
            unaccented_name.lower()
        )
        for season, unaccented_name in zip(SEASONS, UNACCENTED_SEASONS)
    ]
    return (
        union_tables(anomalies, seasons, extremes.withColumn("year", F.year("date")))
        .groupBy("year")
        .agg(
            F.coalesce(F.sum("nb_anomalies"), F.lit(0)).alias("nb_anomalies"),
            F.count("month").alias("abnormal_months"),
            *season_means,
            *_extreme_day_aggregates(),
        )
    )


def _extreme_day_aggregates() -> list[Column]:
    return [F.count_if(kind).alias(kind) for kind in EXTREME_KINDS]
