"""The bike queries in DuckDB SQL, over views named after the landed tables."""

from citylake.queries.common_sql import (
    distance_km,
    divide_half_even,
    finite_or_null,
    assign_city_sql,
)

_MILLI = "round(taux_utilisation * 1000)::BIGINT"


def _rounded_mean_sql(milli_expr: str) -> str:
    return f"{divide_half_even(f'sum({milli_expr})', 'count(*)')} / 1000"


def _typed_sql(rows: str) -> str:
    bikes = finite_or_null("r.bikes_available")
    slots = finite_or_null("r.free_slots")
    return rf"""
        SELECT source_file, row_no, station_id, station_name,
               {finite_or_null("latitude")} AS latitude, {finite_or_null("longitude")} AS longitude,
               trunc(coalesce({bikes}, 0))::BIGINT AS bikes_available,
               trunc(coalesce({slots}, 0))::BIGINT AS free_slots,
               CASE WHEN coalesce({bikes}, {slots}) IS NOT NULL
                    THEN (trunc(coalesce({bikes}, 0)) + trunc(coalesce({slots}, 0)))::BIGINT
               END AS total_docks,
               reseau, ville,
               CASE WHEN regexp_full_match(r.timestamp, '\d{{4}}-\d\d-\d\dT\d\d.\d\d.[0-5]\dZ')
                    THEN try_strptime(r.timestamp, ['%Y-%m-%dT%H-%M-%SZ', '%Y-%m-%dT%H:%M:%SZ'])
               END AS timestamp
        FROM {rows} AS r"""


def _cleaned_sql(rows: str) -> str:
    return f"""
        SELECT * FROM ({_typed_sql(rows)})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND total_docks > 0
        QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, station_id, timestamp)"""


BIKE_SNAPSHOT_COLLECT = """
    SELECT request_id, station_no, s.id AS station_id, s.name AS station_name, s.latitude,
           s.longitude,
           s.free_bikes AS bikes_available, s.empty_slots AS free_slots, n.name AS reseau,
           coalesce(n.location.city, 'inconnue') AS ville, timestamp
    FROM (SELECT request_id, network_id, timestamp, unnest(network.stations) AS s,
                 (generate_subscripts(network.stations, 1) - 1)::INT AS station_no
                 FROM bike_payloads)
    JOIN bike_networks AS n ON n.id = network_id WHERE upper(n.location.country) = 'FR'"""

TYPED_READINGS = _typed_sql("bike_readings")

BIKE_SILVER = _cleaned_sql("bike_readings")

READABLE_SNAPSHOTS = """
    SELECT source_file, from_json(document, '[{
        "station_id": "VARCHAR", "station_name": "VARCHAR", "latitude": "DOUBLE",
        "longitude": "DOUBLE", "bikes_available": "DOUBLE", "free_slots": "DOUBLE",
        "reseau": "VARCHAR", "ville": "VARCHAR", "timestamp": "VARCHAR"}]') AS stations
    FROM (SELECT source_file, try_cast(content AS JSON) AS document FROM bike_files)
    WHERE json_type(document) = 'ARRAY'"""

BIKE_JSON_TO_SILVER = _cleaned_sql(
    f"""(SELECT source_file, generate_subscripts(stations, 1) - 1 AS row_no,
                unnest(stations, recursive := true) FROM ({READABLE_SNAPSHOTS}))"""
)

BIKE_SILVER_UPSERT = f"""
    SELECT * FROM ({BIKE_SILVER})
    WHERE source_file NOT IN (SELECT source_file FROM ({READABLE_SNAPSHOTS})
                              WHERE len(stations) > 0)
    UNION ALL SELECT * FROM ({BIKE_JSON_TO_SILVER})"""

RATED_READINGS = f"""
    SELECT *, {divide_half_even("bikes_available * 1000", "total_docks")} / 1000
               AS taux_utilisation,
           CASE WHEN taux_utilisation < 0.1 THEN 'empty'
                WHEN taux_utilisation > 0.9 THEN 'full' ELSE 'normal' END AS state
    FROM ({BIKE_SILVER})"""

BIKE_FILL_RATE = f"""
    SELECT source_file, row_no, station_id, timestamp, taux_utilisation, state
    FROM ({RATED_READINGS})"""


def _alert_ranking_sql(state: str, count_alias: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY count(*) DESC, station_id) AS rank_no, station_id,
               any_value(station_name ORDER BY source_file, row_no) AS station_name,
               any_value(ville ORDER BY source_file, row_no) AS ville,
               count(*) AS {count_alias}, avg(taux_utilisation) AS taux_moyen
        FROM ({RATED_READINGS}) WHERE state = '{state}' AND station_id IS NOT NULL
        GROUP BY station_id"""


EMPTY_STATIONS = _alert_ranking_sql("empty", "nb_alertes_vide")

FULL_STATIONS = _alert_ranking_sql("full", "nb_alertes_sature")

STATION_FILL_RANKING = f"""
    SELECT row_number() OVER (
               ORDER BY sum({_MILLI}) / count(*) DESC, station_id, station_name, ville) AS rank_no,
           station_id, station_name, ville, {_rounded_mean_sql(_MILLI)} AS taux_moyen,
           {_rounded_mean_sql("bikes_available * 1000")} AS bikes_moyen,
           {_rounded_mean_sql("free_slots * 1000")} AS slots_moyen, count(timestamp) AS nb_snapshots
    FROM ({RATED_READINGS}) WHERE station_id || station_name || ville IS NOT NULL
    GROUP BY station_id, station_name, ville"""

BIKE_HOURLY_PROFILE = f"""
    SELECT hour(timestamp)::INT AS heure, {_rounded_mean_sql("bikes_available * 1000")} AS bikes_moyen,
           {_rounded_mean_sql(_MILLI)} AS taux_moyen
    FROM ({RATED_READINGS}) WHERE timestamp IS NOT NULL GROUP BY ALL"""

CITY_IMBALANCE = f"""
    SELECT ville, count(DISTINCT station_id) AS nb_stations,
           sum(bikes_available)::BIGINT AS bikes_total,
           sum(free_slots)::BIGINT AS slots_total, {_rounded_mean_sql(_MILLI)} AS taux_moyen
    FROM ({RATED_READINGS}) WHERE ville IS NOT NULL GROUP BY ville"""

_GOLD_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS gold_table, {key}::VARCHAR AS row_key, * FROM ({query})"
    for name, key, query in [
        ("taux_par_station", "rank_no", STATION_FILL_RANKING),
        ("stations_vides", "rank_no", EMPTY_STATIONS),
        ("stations_saturees", "rank_no", FULL_STATIONS),
        ("pics_horaires", "heure", BIKE_HOURLY_PROFILE),
        ("desequilibre_ville", "ville", CITY_IMBALANCE),
    ]
)

BIKE_GOLD_BUILD = f"""
    SELECT gold_table, row_key, station_id, station_name, ville, heure, rank_no, taux_moyen,
           bikes_moyen, slots_moyen, nb_snapshots, nb_alertes_vide, nb_alertes_sature, nb_stations,
           bikes_total, slots_total
    FROM ({_GOLD_ROWS})"""

STATION_SERIES = f"""
    SELECT *, timestamp::DATE AS date,
           date_diff('second', lag(timestamp) OVER in_time, timestamp) AS elapsed,
           CASE WHEN elapsed <= 10800 THEN elapsed END AS step_seconds,
           CASE WHEN elapsed <= 10800 THEN bikes_available - lag(bikes_available)
               OVER in_time END AS change,
           coalesce(elapsed <= 10800 AND state = lag(state) OVER in_time, false) AS same_spell
    FROM (SELECT * FROM ({RATED_READINGS}) WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
          QUALIFY source_file = min(source_file) OVER (PARTITION BY station_id, timestamp))
    WINDOW in_time AS (PARTITION BY station_id ORDER BY timestamp)"""

_DESCRIPTION = ("station_name", "reseau", "ville", "latitude", "longitude")
_FILLED = ", ".join(
    f"{column} := coalesce(last_value({column} IGNORE NULLS) OVER so_far,"
    f" first_value({column} IGNORE NULLS) OVER from_now)"
    for column in _DESCRIPTION
)

BIKE_STATION_HISTORY = f"""
    WITH filled AS (
        SELECT station_id, timestamp, struct_pack({_FILLED}) AS description FROM ({STATION_SERIES})
        WINDOW so_far AS (PARTITION BY station_id ORDER BY timestamp),
               from_now AS (so_far ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
    changes AS (
        SELECT *, description IS DISTINCT FROM
                  lag(description) OVER (PARTITION BY station_id ORDER BY timestamp) AS opens
        FROM filled),
    versions AS (
        SELECT station_id, version_no, description, min(timestamp) AS valid_from,
               count(*) AS readings
        FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY station_id ORDER BY timestamp))::INT
                        AS version_no FROM changes)
        GROUP BY ALL)
    SELECT station_id, version_no, description.*, valid_from,
           lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to, readings
    FROM versions"""

BIKE_STATION_FLOWS = f"""
    SELECT station_id, date, count(*) AS readings,
           coalesce(sum(-change) FILTER (change < 0), 0)::BIGINT AS departures,
           coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS arrivals,
           coalesce(sum(step_seconds), 0)::BIGINT AS observed_seconds
    FROM ({STATION_SERIES}) GROUP BY ALL"""

BIKE_DAILY_PEAKS = f"""
    SELECT ville, date, first(hour ORDER BY moves DESC, hour) AS peak_hour,
           max(moves) AS peak_moves,
           sum(moves)::BIGINT AS day_moves, max(moves) / sum(moves) AS peak_share
    FROM (SELECT ville, date, hour(timestamp)::INT AS hour, sum(abs(change))::BIGINT AS moves
          FROM ({STATION_SERIES}) WHERE ville IS NOT NULL AND change IS NOT NULL GROUP BY ALL)
    GROUP BY ALL HAVING sum(moves) > 0"""

BIKE_CRITICAL_SPELLS = f"""
    SELECT station_id, state, min(timestamp) AS start_time, max(timestamp) AS end_time,
           date_diff('second', start_time, end_time) AS duration_seconds, count(*) AS readings
    FROM (SELECT *, sum((NOT same_spell)::INT)
                     OVER (PARTITION BY station_id ORDER BY timestamp) AS spell
          FROM ({STATION_SERIES}))
    WHERE state <> 'normal' GROUP BY station_id, state, spell"""

BIKE_SHORTAGE_ZONES = f"""
    SELECT row_number() OVER (ORDER BY empty_share DESC, cell_lat, cell_lon) AS rank_no, *
    FROM (SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
                 count(DISTINCT station_id) AS nb_stations, count(*) AS readings,
                 count(*) FILTER (state = 'empty') AS empty_readings,
                 empty_readings / readings AS empty_share, avg(taux_utilisation) AS taux_moyen
          FROM ({RATED_READINGS})
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2)
    WHERE empty_readings > 0"""

_KM_APART = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")

BIKE_SHORTAGE_CLUSTERS = f"""
    WITH RECURSIVE stations AS MATERIALIZED (
        SELECT * FROM ({STATION_SERIES}) WHERE state = 'empty'
        QUALIFY timestamp = max(timestamp) OVER (PARTITION BY station_id, date)),
    links AS MATERIALIZED (
        SELECT date, a.station_id, b.station_id AS other
        FROM stations AS a JOIN stations AS b USING (date) WHERE {_KM_APART} <= 0.5),
    chains AS (
        SELECT * FROM links
        UNION
        SELECT chains.date, chains.station_id, links.other
        FROM chains JOIN links ON links.date = chains.date AND links.station_id = chains.other)
    SELECT date, station_id, min(other) AS cluster_id, count(*) AS cluster_size FROM chains
    GROUP BY ALL"""

BIKE_REBALANCING_PAIRS = f"""
    WITH hours AS MATERIALIZED (
        SELECT *, date_trunc('hour', timestamp) AS hour_start FROM ({STATION_SERIES})
        QUALIFY timestamp = max(timestamp) OVER (PARTITION BY station_id, hour_start))
    SELECT a.station_id, a.hour_start, a.reseau, b.station_id AS donor_id,
           CASE WHEN donor_id IS NOT NULL THEN {_KM_APART} END AS distance_km,
           b.bikes_available AS donor_bikes
    FROM (FROM hours WHERE state = 'empty') AS a LEFT JOIN (FROM hours WHERE state = 'full') AS b
      ON a.hour_start = b.hour_start AND a.reseau = b.reseau AND {_KM_APART} <= 1
    QUALIFY row_number() OVER (
        PARTITION BY a.station_id, a.hour_start ORDER BY distance_km, donor_id) = 1"""

CITY_READINGS = f"""
    SELECT * FROM ({assign_city_sql(RATED_READINGS, "ville")})
    WHERE city <> 'unknown' AND timestamp IS NOT NULL"""

BIKE_CITY_DAILY = f"""
    SELECT timestamp::DATE AS date, city, avg(taux_utilisation) AS avg_usage_pressure,
           count(DISTINCT station_id) FILTER (state <> 'normal') AS critical_stations_count
    FROM ({CITY_READINGS}) GROUP BY ALL"""
