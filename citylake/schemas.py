"""Explicit schemas for the raw feeds and stored tables, as Spark DDL.

Schemas are never inferred: a column missing from a file is read as null, so every table always
has all its columns.
"""

from functools import cache

from pyspark.sql.types import StructType

BIKE_SNAPSHOT_ROW = """
    station_id string, station_name string, latitude double, longitude double,
    bikes_available double, free_slots double, reseau string, ville string, timestamp string"""

AIR_DOCUMENT = """
    results array<struct<
        location struct<
            id bigint, name string, locality string,
            coordinates struct<latitude double, longitude double>>,
        sensors array<struct<
            id string, parameter struct<name string, units string>,
            value string, datetime string>>>>"""

LANDED = {
    "station_catalog": """
        usaf string, wban string, station_name string, ctry string,
        latitude double, longitude double""",
    "weather_obs": """
        source_file string, row_no bigint, station string, date string,
        tmp string, wnd string, slp string, aa1 string, vis string""",
    "weather_archive": "source_file string, content string",
    "bike_networks": "id string, name string, location struct<country string, city string>",
    "bike_payloads": """
        request_id bigint, network_id string, timestamp string,
        network struct<stations array<struct<
            id string, name string, latitude double, longitude double,
            free_bikes double, empty_slots double>>>""",
    "bike_readings": f"source_file string, row_no bigint, {BIKE_SNAPSHOT_ROW}",
    "bike_files": "source_file string, content string",
    "air_snapshots": f"source_file string, bronze_date date, {AIR_DOCUMENT}",
    "air_files": "source_file string, bronze_date date, content string",
    "street_nodes": "node_id bigint, latitude double, longitude double, station_id string",
    "street_edges": """
        edge_id bigint, from_node bigint, to_node bigint, length_m int, one_way boolean""",
    "street_air": f"source_file string, bronze_date date, {AIR_DOCUMENT}",
    "route_requests": """
        trip_id bigint, date date, city string, from_station_id string, to_station_id string""",
}

# Landed tables per feed: one for raw rows, and one for late-arriving and redelivered files.
FEED_TABLES = {
    "weather": "weather_obs",
    "bikes": "bike_readings",
    "air": "air_snapshots",
}
FILE_TABLES = {"weather": "weather_archive", "bikes": "bike_files", "air": "air_files"}

SILVER_WEATHER = """
    source_file string, station_id string, timestamp timestamp, temperature double,
    wind_direction int, wind_speed double, pressure double, precipitation double, visibility int"""

SILVER_BIKES = """
    source_file string, row_no bigint, station_id string, station_name string,
    latitude double, longitude double, bikes_available bigint, free_slots bigint,
    total_docks bigint, reseau string, ville string, timestamp timestamp"""

SILVER_AIR = """
    source_file string, site_no int, sensor_no int, bronze_date date, sensor_id string,
    pollutant string, value double, unit string, latitude double, longitude double,
    timestamp timestamp, city string"""

AIR_DAILY = """
    date date, city string, avg_pm25 double, avg_pm10 double, avg_no2 double, avg_o3 double,
    avg_co double, pollution_episode_flag boolean"""

_WEATHER_METRICS = """
    avg_temperature double, max_temperature double, min_temperature double,
    avg_wind_speed double, max_wind_speed double, avg_pressure double, avg_visibility double,
    is_extreme_hot boolean, is_extreme_cold boolean, is_extreme_wind boolean, temp_anomaly double"""

_BIKE_METRICS = "avg_usage_pressure double, critical_stations_count bigint"

WEATHER_DAILY = f"date date, city string, {_WEATHER_METRICS}, is_rainy boolean"

BIKES_DAILY = f"date date, city string, {_BIKE_METRICS}"

STATION_HISTORY = """
    station_id string, version_no int, station_name string, reseau string, ville string,
    latitude double, longitude double, valid_from timestamp, valid_to timestamp, readings bigint"""

GOLD = {
    "anomalies_temperature": """
        year int, month int, nb_anomalies bigint,
        temp_min double, temp_max double, temp_moy double""",
    "correlation_meteo_visibilite": """
        variable string, temperature double, wind_speed double, pressure double,
        visibility double""",
    "evolution_saisonniere": """
        year int, saison string, temp_moyenne double, temp_min double, temp_max double,
        nb_mesures bigint""",
    "jours_extremes": """
        date date, temp_max double, temp_min double, vent_max double, precip_total double,
        visibilite_min int, gel boolean, canicule boolean, tempete boolean,
        fortes_pluies boolean, brouillard boolean, jour_extreme boolean""",
    "taux_par_station": """
        rank_no bigint, station_id string, station_name string, ville string,
        taux_moyen double, bikes_moyen double, slots_moyen double, nb_snapshots bigint""",
    "stations_vides": """
        rank_no bigint, station_id string, station_name string, ville string,
        nb_alertes_vide bigint, taux_moyen double""",
    "stations_saturees": """
        rank_no bigint, station_id string, station_name string, ville string,
        nb_alertes_sature bigint, taux_moyen double""",
    "pics_horaires": "heure int, bikes_moyen double, taux_moyen double",
    "desequilibre_ville": """
        ville string, nb_stations bigint, bikes_total bigint, slots_total bigint,
        taux_moyen double""",
    "daily_aggregates": AIR_DAILY,
    "merged_daily": f"{AIR_DAILY}, {_WEATHER_METRICS}, {_BIKE_METRICS}",
}


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema, in order."""
    return _parse_ddl(schema).fieldNames()


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
