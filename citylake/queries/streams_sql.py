"""Expected final output of the streaming queries, in DuckDB SQL over views of the landed tables.

Streams that maintain Silver and Gold tables produce the same final results as the batch queries.
"""

from citylake.queries.air_sql import AIR_GOLD_DAILY, AIR_GOLD_LATE_MERGE, AIR_SILVER
from citylake.queries.bikes_sql import (
    BIKE_JSON_TO_SILVER,
    CITY_READINGS,
    RATED_READINGS,
)
from citylake.queries.common_sql import exact_sum

STREAM_BIKE_SILVER = BIKE_JSON_TO_SILVER

STREAM_AIR_SILVER = AIR_SILVER

STREAM_AIR_DAY_INDEX = f"""
    SELECT DISTINCT city, timestamp::DATE AS date, bronze_date,
           (bronze_date - date)::INT AS days_late
    FROM ({AIR_SILVER}) WHERE date <> bronze_date"""

STREAM_AIR_DAILY = AIR_GOLD_DAILY

STREAM_AIR_DAILY_CORRECTED = (
    f"SELECT * EXCLUDE (refreshed) FROM ({AIR_GOLD_LATE_MERGE})"
)

STREAM_AIR_DISTINCT_READINGS = f"""
    SELECT sensor_id, pollutant, timestamp, value, unit, city, source_file,
           count(*) OVER reading AS copies
    FROM ({AIR_SILVER}) WHERE sensor_id IS NOT NULL
    WINDOW reading AS (PARTITION BY sensor_id, pollutant, timestamp)
    QUALIFY source_file = min(source_file) OVER reading"""

STREAM_BIKE_STATION_STATUS = f"""
    SELECT station_id, max(timestamp) AS last_seen,
           unnest(arg_min(struct_pack(station_name, ville, bikes_available, free_slots, state),
                          (-epoch(timestamp), source_file))),
           count(*) AS nb_snapshots, count(*) FILTER (state = 'empty') AS nb_alertes_vide,
           count(*) FILTER (state = 'full') AS nb_alertes_sature
    FROM ({RATED_READINGS}) WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY station_id"""

STREAM_BIKE_CITY_WINDOWS = f"""
    SELECT ville,
           time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(15 * quarter) AS window_start,
           count(*) AS readings, count(*) FILTER (state = 'empty') AS empty_readings,
           count(*) FILTER (state = 'full') AS full_readings, avg(taux_utilisation) AS taux_moyen
    FROM ({RATED_READINGS}), range(4) AS quarters(quarter)
    WHERE ville IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""

STREAM_BIKE_CRITICAL_ALERTS = f"""
    WITH instants AS (
        SELECT station_id, state, timestamp, count(*) AS copies,
               timestamp > lag(timestamp) OVER (PARTITION BY station_id, state ORDER BY timestamp)
                           + INTERVAL 2 HOUR AS after_gap
        FROM ({RATED_READINGS})
        WHERE state <> 'normal' AND station_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY 1, 2, 3)
    SELECT station_id, state, min(timestamp) AS start_time, max(timestamp) AS end_time,
           sum(copies)::BIGINT AS readings
    FROM (SELECT *, count(*) FILTER (after_gap)
                        OVER (PARTITION BY station_id, state ORDER BY timestamp) AS alert
          FROM instants)
    GROUP BY station_id, state, alert"""

STREAM_CYCLIST_ALERTS = f"""
    SELECT city, hour_start, station_id, avg_pm25, max_bikes
    FROM (SELECT city, date_trunc('hour', timestamp) AS hour_start, avg(value) AS avg_pm25
          FROM ({AIR_SILVER}) WHERE pollutant = 'pm25'
          GROUP BY ALL HAVING {exact_sum("value")} > 15 * count(*))
    JOIN (SELECT city, date_trunc('hour', timestamp) AS hour_start, station_id,
                 max(bikes_available) AS max_bikes
          FROM ({CITY_READINGS}) WHERE station_id IS NOT NULL AND bikes_available > 0
          GROUP BY ALL) USING (city, hour_start)"""
