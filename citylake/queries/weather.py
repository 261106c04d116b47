"""Queries on the weather feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.frames import union_with_labels
from citylake.operators.weather import clean, climate, report, rollups, series, stations
from citylake.plans import weather as jobs
from citylake.plans.lake import Lake
from citylake.queries import inputs
from citylake.sources.archive import table_archive
from citylake.sources.landed import read_landed

CURRENT_YEAR = 2025

_GOLD_KEYS = {
    "anomalies_temperature": ("year", "month"),
    "correlation_meteo_visibilite": ("variable",),
    "evolution_saisonniere": ("year", "saison"),
    "jours_extremes": ("date",),
}


def weather_missing_files(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """List the French station-year files that still need to be downloaded from the archive."""
    french_stations_df = stations.select_country_stations(
        read_landed(spark, data_dir, "station_catalog")
    )
    years = range(current_year - jobs.LOOKBACK_YEARS, current_year + 1)
    manifest_df = stations.build_fetch_manifest(
        french_stations_df, years, read_landed(spark, data_dir, "weather_obs")
    )
    return manifest_df.filter(~F.col("is_landed")).drop("is_landed")


def weather_archive_download(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Download the missing French station-year files to Bronze and return each file's status."""
    return jobs.download_missing(
        Lake.scratch(spark),
        read_landed(spark, data_dir, "station_catalog"),
        table_archive(read_landed(spark, data_dir, "weather_archive")),
        current_year,
        landed_elsewhere=read_landed(spark, data_dir, "weather_obs"),
    )


def weather_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive's CSV files in Bronze, parse each with its own header, and return Silver."""
    lake = Lake.scratch(spark)
    jobs.load_files(lake, read_landed(spark, data_dir, "weather_archive"))
    return lake.silver_weather.read()


def weather_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed weather records, write them to Silver, and return the table."""
    return _lake_with_silver(spark, data_dir).silver_weather.read()


def weather_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and reissued station-year files into an existing Silver table, and return it."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.load_files(lake, read_landed(spark, data_dir, "weather_archive"))
    return lake.silver_weather.read()


def weather_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four Gold weather tables from Silver and return their contents in long format."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)

    def unpivot_gold_table(name: str) -> DataFrame:
        gold_df = lake.gold(name).read()
        key_cols = _GOLD_KEYS[name]
        measure_cols = [
            F.col(column).cast("double")
            for column in gold_df.columns
            if column not in key_cols
        ]
        keyed_df = gold_df.select(
            F.concat_ws("|", *key_cols).alias("row_key"), *measure_cols
        )
        return keyed_df.unpivot("row_key", None, "measure", "value")

    return union_with_labels(
        "gold_table", {name: unpivot_gold_table(name) for name in jobs.GOLD_TABLES}
    )


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather report from Gold and return its yearly overview."""
    lake = _lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)
    jobs.build_report(lake)
    return lake.read_report("weather/overview")


def weather_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the six packed measures in each landed weather record."""
    decoded_df = clean.decode_weather(read_landed(spark, data_dir, "weather_obs"))
    return decoded_df.select("source_file", "row_no", *clean.PACKED_MEASURES)


def temperature_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures more than two standard deviations from their calendar month's mean."""
    return climate.flag_temperature_outliers(inputs.weather(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max and mean of temperature outliers by year and month."""
    return climate.temperature_anomalies(inputs.weather(spark, data_dir))


def anomalies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature outliers by month and year."""
    return report.anomalies_by_month(temperature_anomalies(spark, data_dir))


def anomaly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot temperature outlier counts to one row per year and one column per month."""
    return report.anomaly_calendar(temperature_anomalies(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of temperature, wind speed, pressure and visibility."""
    return climate.weather_correlation(inputs.weather(spark, data_dir))


def seasonal_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature by year and season across all stations."""
    return climate.seasonal_temperature(inputs.weather(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal mean temperatures in calendar order."""
    return report.seasonal_trend(seasonal_temperature(spark, data_dir))


def approx_temperature_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's normal temperature range for each calendar month."""
    return climate.temperature_normals(inputs.weather(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with frost, heat, storm, heavy rain or fog anywhere in the country."""
    return climate.extreme_days(inputs.weather(spark, data_dir))


def extreme_days_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with frost, heat, storm, heavy rain or fog for each station."""
    return climate.extreme_days(inputs.weather(spark, data_dir), by=["station_id"])


def extreme_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme days by event type over the full history."""
    return report.extreme_day_counts(extreme_days(spark, data_dir))


def extreme_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme days by event type and year."""
    return report.extreme_days_by_year(extreme_days(spark, data_dir))


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of three or more consecutive extreme days of the same type."""
    return climate.weather_spells(extreme_days_by_station(spark, data_dir))


def weather_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings hourly, interpolating gaps of up to six hours."""
    return series.resample_hourly(inputs.weather(spark, data_dir))


def weather_station_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station in the catalog to the nearest city within 30 km."""
    return stations.map_stations_to_cities(
        read_landed(spark, data_dir, "station_catalog")
    )


def weather_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings by city and day."""
    return rollups.weather_city_daily(*inputs.city_weather(spark, data_dir))


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    jobs.load_lines(lake, read_landed(spark, data_dir, "weather_obs"))
    return lake
