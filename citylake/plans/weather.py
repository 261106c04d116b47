"""Weather pipeline jobs, from archive download to report tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import COUNTRY
from citylake.operators.weather import climate, report
from citylake.operators.weather.clean import clean_weather
from citylake.operators.weather.rollups import weather_city_daily
from citylake.operators.weather.stations import (
    select_country_stations,
    build_fetch_manifest,
    map_stations_to_cities,
)
from citylake.plans.deliveries import FileFeed, cleaning, find_pending_files
from citylake.plans.lake import Lake
from citylake.plans.steps import (
    log_file_counts,
    run_skipping_corrupt_files,
    write_gold,
    write_reports,
)
from citylake.runtime import materialize
from citylake.sources.archive import Archive, download
from citylake.sources.formats import parse_weather_files, weather_lines
from citylake.sources.table import Table

LOOKBACK_YEARS = 5

GOLD_TABLES = {
    "anomalies_temperature": climate.temperature_anomalies,
    "correlation_meteo_visibilite": climate.weather_correlation,
    "evolution_saisonniere": climate.seasonal_temperature,
    "jours_extremes": climate.extreme_days,
}

FILE_FEED = FileFeed("weather", parse_weather_files, weather_lines, clean_weather)


def download_missing(
    lake: Lake,
    catalog: DataFrame,
    archive: Archive,
    current_year: int,
    earlier_years: int = LOOKBACK_YEARS,
    country: str = COUNTRY,
    landed_elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Download a country's missing station-year files to Bronze and return each file's ``status``.

    Files already in Bronze, or listed in the ``source_file`` column of ``landed_elsewhere``, are
    skipped.
    """
    landed_df = lake.bronze_weather.listing().select("source_file")
    if landed_elsewhere is not None:
        landed_df = landed_df.unionByName(landed_elsewhere.select("source_file"))
    years = range(current_year - earlier_years, current_year + 1)
    manifest_df = materialize(
        build_fetch_manifest(
            select_country_stations(catalog, country), years, landed_df
        )
    )
    downloads_df = download(
        manifest_df.filter(~F.col("is_landed")), archive, lake.bronze_weather
    )
    status = F.coalesce("status", F.lit("skipped")).alias("status")
    outcomes_df = manifest_df.join(downloads_df, "source_file", "left").select(
        "station_file_id", "year", "source_file", status
    )
    log_file_counts("Weather download", outcomes_df)
    return outcomes_df


def load_lines(lake: Lake, lines_df: DataFrame) -> None:
    """Clean raw lines and load them into Silver. A file with valid rows replaces its old version."""
    lake.silver_weather.load(clean_weather(lines_df), ["source_file"])


def load_files(lake: Lake, files: DataFrame) -> dict[str, int]:
    """Land CSV files in Bronze, load them into Silver and return file counts by status.

    A file without content cannot be landed and counts as an error.
    """
    return load_bronze(lake, lake.bronze_weather.land(files))


def load_bronze(
    lake: Lake, files_df: DataFrame | None = None, history: DataFrame | None = None
) -> dict[str, int]:
    """Clean the Bronze files in ``files_df`` and upsert them into Silver, skipping invalid files.

    Defaults to all pending files. Raw ``history`` rows are loaded in the same write, unless those
    files supersede them.
    """
    files_df = find_pending_files(lake, "weather") if files_df is None else files_df
    with cleaning(lake, FILE_FEED, files_df, history) as batch:
        lake.silver_weather.upsert(batch.rows, FILE_FEED.keys)
    return batch.counts


def build_gold(lake: Lake, allow_empty: bool = False) -> dict[str, str]:
    """Overwrite the four Gold weather tables.

    Returns the corrupt Silver files that were skipped, with their errors. Raises ``NoDataError`` if
    Silver has no data, unless ``allow_empty`` is set.
    """

    def build(silver_table: Table) -> None:
        write_gold(
            lake,
            silver_table.read() if allow_empty else silver_table.require(),
            GOLD_TABLES,
        )

    return run_skipping_corrupt_files(lake, "gold_weather", lake.silver_weather, build)


def build_daily(lake: Lake, catalog: DataFrame) -> dict[str, str]:
    """Overwrite the city-day weather for the cross-feed table and return the skipped corrupt files."""

    def build(silver_table: Table) -> None:
        stations_df = map_stations_to_cities(catalog, lake.cities)
        lake.daily_weather.overwrite(
            weather_city_daily(silver_table.read(), stations_df)
        )

    return run_skipping_corrupt_files(lake, "daily_weather", lake.silver_weather, build)


def build_report(lake: Lake) -> None:
    """Rebuild the weather report tables from Gold."""
    anomalies_df, correlation_df, seasonal_df, extremes_df = (
        lake.gold(name).read() for name in GOLD_TABLES
    )
    builders = {
        "weather/overview": lambda: report.yearly_overview(
            anomalies_df, seasonal_df, extremes_df
        ),
        "weather/anomalies_by_month": lambda: report.anomalies_by_month(anomalies_df),
        "weather/anomaly_calendar": lambda: report.anomaly_calendar(anomalies_df),
        "weather/correlation": lambda: correlation_df,
        "weather/seasonal_trend": lambda: report.seasonal_trend(seasonal_df),
        "weather/extreme_day_counts": lambda: report.extreme_day_counts(extremes_df),
        "weather/extreme_days_by_year": lambda: report.extreme_days_by_year(
            extremes_df
        ),
    }
    write_reports(lake, builders)
