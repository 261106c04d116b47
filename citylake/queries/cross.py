"""Queries that combine the air, weather and bike feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citylake.operators.air.levels import air_city_hourly, air_daily
from citylake.operators.audit import control_totals, with_origin
from citylake.operators.bikes.rollups import (
    bikes_city_daily,
    bikes_city_hourly,
    moves_city_hourly,
)
from citylake.operators.bikes.series import build_station_series
from citylake.operators.cross import daily, exposure, hourly, routes
from citylake.operators.frames import union_with_labels
from citylake.operators.weather.rollups import (
    weather_city_hourly,
    weather_city_instants,
)
from citylake.plans import air as air_jobs
from citylake.plans import cross as jobs
from citylake.plans.lake import Lake
from citylake.plans.refresh import Feeds, land_files, land_history, refresh, table_sizes
from citylake.plans.rollback import roll_back
from citylake.plans.verify import verify_silver
from citylake.queries import inputs
from citylake.queries.bikes import bike_city_daily
from citylake.queries.weather import weather_city_daily
from citylake.runtime import run_concurrently
from citylake.sources.landed import read_landed
from citylake.sources.paths import stored


def lake_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver, Gold and cross tables from all three feeds and return their row counts."""
    lake = Lake.scratch(spark)
    refresh(lake, Feeds.landed(spark, data_dir))
    return table_sizes(lake)


def lake_redelivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, ingest new and redelivered files, reload, and return per-file control totals.

    Totals are computed on Silver after the last step, a full refresh from Bronze only.
    """
    history = Feeds.landed(spark, data_dir)
    files = inputs.delivered_files(spark, data_dir)
    lake = _build_updated_lake(spark, history, files)
    refresh(lake, Feeds(history.catalog), reload=True)

    def summarize_feed(feed: str) -> DataFrame:
        file_totals = control_totals(feed, lake.silver[feed].read())
        return with_origin(file_totals, history.by_name[feed], files[feed])

    return union_with_labels("feed", {feed: summarize_feed(feed) for feed in files})


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, land the delivered files, and reconcile Silver against Bronze per file.

    The files whose status is not ``equal`` are exactly those the next refresh would change.
    """
    lake = Lake.scratch(spark)
    history = Feeds.landed(spark, data_dir)
    land_history(lake, history)
    refresh_from_bronze = partial(refresh, lake, Feeds(history.catalog))
    run_concurrently(
        spark, [partial(refresh_from_bronze, f"silver_{feed}") for feed in lake.silver]
    )
    land_files(lake, inputs.delivered_files(spark, data_dir))
    return verify_silver(lake)


def lake_correction_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the lake, roll back all redeliveries, and return per-file totals before and after.

    The post-rollback totals are computed on Silver after a full refresh from Bronze only.
    """
    history = Feeds.landed(spark, data_dir)
    files = inputs.delivered_files(spark, data_dir)
    lake = _build_updated_lake(spark, history, files)

    def compute_totals(suffix: str) -> DataFrame:
        totals = {
            feed: control_totals(feed, table.read())
            for feed, table in lake.silver.items()
        }
        renames = {"row_count": f"rows_{suffix}", "value_sum": f"sum_{suffix}"}
        return union_with_labels("feed", totals).withColumnsRenamed(renames)

    def find_redelivered_files(feed: str) -> DataFrame:
        return (
            lake.bronze_history(feed)
            .files()
            .join(files[feed], "source_file", "left_semi")
        )

    totals_before = stored(compute_totals("before"))
    roll_back(
        lake, {feed: find_redelivered_files(feed) for feed in files}, history.catalog
    )
    refresh(lake, Feeds(history.catalog), reload=True)
    comparison = totals_before.join(
        compute_totals("after"), ["feed", "source_file"], "full"
    )
    return comparison.fillna({"rows_before": 0, "rows_after": 0})


def cross_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the persisted daily air, weather and bike tables into the cross table and return it."""
    return _lake_with_cross(spark, data_dir).gold(jobs.GOLD_TABLE).read()


def cross_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cross-domain report from Gold and return its correlation matrix."""
    lake = _lake_with_cross(spark, data_dir)
    if jobs.build_report(lake):
        return lake.read_report("cross/correlation")
    return daily.cross_correlation(lake.gold(jobs.GOLD_TABLE).read())


def wind_dispersion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean wind speed and PM2.5 per city and day."""
    # No bike column is selected, so Spark prunes that scan; ``city_bikes`` would force it.
    bikes = bikes_city_daily(inputs.bikes(spark, data_dir))
    merged = daily.merge_city_daily(*_air_and_weather_daily(spark, data_dir), bikes)
    return daily.wind_dispersion_points(merged)


def usage_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of bike usage pressure on temperature for each city."""
    return daily.usage_temperature_fit(
        daily.merge_city_daily(*_city_daily_tables(spark, data_dir))
    )


def condition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pollution episodes, ozone and bike usage on days with and without each condition.

    The conditions are low wind, heat, rain, comfortable weather and high PM2.5.
    """
    return daily.condition_impact(*_city_daily_tables(spark, data_dir))


def strong_interaction_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a city's weather, pollution and bike usage were all anomalous."""
    return daily.strong_interaction_periods(*_city_daily_tables(spark, data_dir))


def cross_city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join air quality, weather and bike activity on city and hour."""
    return hourly.merge_city_hourly(
        air_city_hourly(inputs.air(spark, data_dir)),
        _weather_hourly(spark, data_dir),
        *_bike_hourly_tables(spark, data_dir),
    )


def rain_effect_on_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's bike activity in rainy and dry hours."""
    return hourly.rain_effect(
        _weather_hourly(spark, data_dir), _moves_hourly(spark, data_dir)
    )


def pollution_effect_on_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's bike activity in hours with and without high PM2.5."""
    air = air_city_hourly(inputs.air(spark, data_dir))
    return hourly.pollution_effect(air, _moves_hourly(spark, data_dir))


def cycling_weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike activity by temperature band and wind band."""
    return hourly.weather_bands(
        _weather_hourly(spark, data_dir), *_bike_hourly_tables(spark, data_dir)
    )


def air_readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each air reading to the latest weather observation in its city."""
    observations = weather_city_instants(*inputs.city_weather(spark, data_dir))
    return exposure.join_latest_weather(inputs.air(spark, data_dir), observations)


def cyclist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 exposure of departing cyclists per station and day from the nearest sensor."""
    station_series = build_station_series(inputs.bikes_with_duplicates(spark, data_dir))
    return exposure.cyclist_exposure(station_series, inputs.air(spark, data_dir))


def street_pollution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily PM2.5 for each street segment from the nearest monitoring site."""
    segments = routes.street_segments(*_read_street_network(spark, data_dir))
    midpoints = stored(segments.select("edge_id", "length_m", "latitude", "longitude"))
    return routes.segment_pollution(
        midpoints, inputs.street_air(spark, data_dir)
    ).select(
        "edge_id", "date", "site_latitude", "site_longitude", "avg_pm25", "exposure"
    )


def low_exposure_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-exposure route and the shortest route for each requested trip on its date."""
    trips = read_landed(spark, data_dir, "route_requests")
    air = inputs.street_air(spark, data_dir)
    trip_routes = routes.low_exposure_routes(
        trips, *_read_street_network(spark, data_dir), air
    )
    flagged_routes = routes.with_peaks(
        trip_routes, air_daily(inputs.air(spark, data_dir))
    )
    return flagged_routes.select("trip_id", "status", "peak", *routes.ROUTE_COLUMNS)


def _build_updated_lake(
    spark: SparkSession, history: Feeds, files: dict[str, DataFrame]
) -> Lake:
    """Build a lake from its Bronze history, then incrementally load the delivered files."""
    lake = Lake.scratch(spark)
    land_history(lake, history)
    refresh(lake, Feeds(history.catalog))
    land_files(lake, files)
    refresh(lake, Feeds(history.catalog))
    return lake


def _read_street_network(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_landed(spark, data_dir, name) for name in ("street_nodes", "street_edges")
    ]


def _city_daily_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *_air_and_weather_daily(spark, data_dir), bike_city_daily(spark, data_dir)


def _air_and_weather_daily(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return air_daily(inputs.air(spark, data_dir)), weather_city_daily(spark, data_dir)


def _weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_city_hourly(*inputs.city_weather(spark, data_dir))


def _bike_hourly_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return hourly fill rates and bike movements, cleaning the readings only once for both."""
    unused_cols = "station_name", "reseau", "free_slots", "total_docks"
    readings = stored(inputs.city_bikes(spark, data_dir).drop(*unused_cols))
    return bikes_city_hourly(readings), moves_city_hourly(readings)


def _moves_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves_city_hourly(inputs.city_bikes_with_duplicates(spark, data_dir))


def _lake_with_cross(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    air, weather, bikes = _city_daily_tables(spark, data_dir)
    write_tasks = [
        lambda: lake.gold(air_jobs.GOLD_TABLE).overwrite(air),
        lambda: lake.daily_weather.overwrite(weather),
        lambda: lake.daily_bikes.overwrite(bikes),
    ]
    run_concurrently(spark, write_tasks)
    jobs.build_gold(lake)
    return lake
