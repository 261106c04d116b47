"""The cross-feed queries in DuckDB SQL, over views named after the landed tables."""

from citylake.queries import bikes_sql, weather_sql
from citylake.queries.air_sql import (
    AIR_GOLD_DAILY,
    AIR_SILVER,
    MERGED_AIR_SILVER,
    STREET_READINGS,
)
from citylake.queries.bikes_sql import (
    BIKE_CITY_DAILY,
    BIKE_STATION_FLOWS,
    CITY_READINGS,
    STATION_SERIES,
)
from citylake.queries.common_sql import (
    correlation_matrix,
    distance_km,
    exact_sum,
    assign_city_sql,
)
from citylake.queries.weather_sql import (
    CITY_WEATHER,
    WEATHER_CITY_DAILY,
    WEATHER_SILVER_UPSERT,
)

CROSS_CITY_DAILY = f"""
    SELECT * EXCLUDE (is_rainy) REPLACE (
        coalesce(avg_temperature, 15) AS avg_temperature,
        coalesce(avg_wind_speed, 5) AS avg_wind_speed,
        coalesce(avg_usage_pressure, 0.5) AS avg_usage_pressure,
        coalesce(critical_stations_count, 0) AS critical_stations_count)
    FROM ({AIR_GOLD_DAILY}) LEFT JOIN ({WEATHER_CITY_DAILY}) USING (date, city)
    LEFT JOIN ({BIKE_CITY_DAILY}) USING (date, city)"""

CROSS_REPORT = correlation_matrix(
    CROSS_CITY_DAILY,
    (
        "avg_temperature",
        "avg_wind_speed",
        "avg_pressure",
        "avg_visibility",
        "avg_pm25",
        "avg_pm10",
        "avg_no2",
        "avg_usage_pressure",
        "critical_stations_count",
    ),
)

WIND_DISPERSION_POINTS = f"""
    SELECT city, date, avg_wind_speed, avg_pm25 FROM ({CROSS_CITY_DAILY})
    WHERE avg_pm25 IS NOT NULL"""

USAGE_TEMPERATURE_FIT = f"""
    SELECT city, if(varies, slope, NULL) AS slope, if(varies, intercept, NULL) AS intercept, n
    FROM (SELECT city, max(avg_temperature) - min(avg_temperature) > 1e-11 AS varies, count(*) AS n,
                 regr_slope(avg_usage_pressure, avg_temperature) AS slope,
                 regr_intercept(avg_usage_pressure, avg_temperature) AS intercept
          FROM ({CROSS_CITY_DAILY}) GROUP BY city)"""

CONDITION_IMPACT = f"""
    WITH days AS (
        SELECT *, unnest(['low_wind', 'hot', 'rain', 'comfort', 'high_pm25']) AS condition,
               coalesce(unnest([avg_wind_speed < 3, avg_temperature > 25, is_rainy,
                                avg_temperature BETWEEN 15 AND 22 AND avg_wind_speed < 6,
                                avg_pm25 > 15]), false) AS holds
        FROM (SELECT * REPLACE (round(avg_pm25, 10) AS avg_pm25) FROM ({CROSS_CITY_DAILY}))
        JOIN (SELECT date, city, is_rainy FROM ({WEATHER_CITY_DAILY})) USING (date, city))
    SELECT condition, holds, count(date) AS day_count,
           count(*) FILTER (pollution_episode_flag) AS episode_days,
           episode_days / nullif(sum(episode_days) OVER (PARTITION BY condition), 0)
               AS episode_share,
           avg(avg_o3) AS mean_o3, avg(avg_usage_pressure) AS mean_usage
    FROM (SELECT unnest(['low_wind', 'hot', 'rain', 'comfort', 'high_pm25']) AS condition, holds
          FROM (VALUES (true), (false)) AS cases(holds))
    LEFT JOIN days USING (condition, holds) GROUP BY condition, holds"""


def _abs_zscore_sql(name: str) -> str:
    stddev = f"stddev_samp({name}) OVER same_city"
    return (
        f"if({stddev} > 1e-11, abs({name} - avg({name}) OVER same_city) / {stddev}, 0)"
    )


STRONG_INTERACTION_PERIODS = f"""
    WITH days AS (
        SELECT city, date,
               least({_abs_zscore_sql("avg_pm25")}, {_abs_zscore_sql("avg_usage_pressure")},
                     greatest({_abs_zscore_sql("avg_temperature")}, {_abs_zscore_sql("avg_wind_speed")}))
                         AS strength
        FROM ({AIR_GOLD_DAILY}) JOIN ({WEATHER_CITY_DAILY}) USING (date, city)
        JOIN ({BIKE_CITY_DAILY}) USING (date, city)
        WHERE avg_pm25 + avg_temperature + avg_wind_speed IS NOT NULL
        WINDOW same_city AS (PARTITION BY city))
    SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
           max(strength) AS peak_strength
    FROM (SELECT *, date - (rank() OVER (PARTITION BY city ORDER BY date))::INT AS run
          FROM days WHERE strength > 1)
    GROUP BY city, run"""

_CITY_HOUR = "city, date_trunc('hour', timestamp) AS hour_start"

CROSS_CITY_HOURLY = f"""
    SELECT * REPLACE (
        coalesce(bikes_moved, 0) AS bikes_moved, coalesce(observed_seconds, 0) AS observed_seconds)
    FROM (SELECT {_CITY_HOUR}, avg(value) FILTER (pollutant = 'pm25') AS avg_pm25,
                 avg(value) FILTER (pollutant = 'no2') AS avg_no2,
                 avg(value) FILTER (pollutant = 'o3') AS avg_o3
          FROM ({AIR_SILVER}) GROUP BY ALL)
    FULL JOIN (SELECT {_CITY_HOUR},
                      {exact_sum("temperature")} / count(temperature) AS avg_temperature,
                      {exact_sum("wind_speed")} / count(wind_speed) AS avg_wind_speed,
                      max(precipitation) > 0 AS is_rainy
               FROM ({CITY_WEATHER}) GROUP BY ALL) USING (city, hour_start)
    FULL JOIN (SELECT {_CITY_HOUR}, avg(taux_utilisation) AS avg_usage_pressure
               FROM ({CITY_READINGS}) GROUP BY ALL) USING (city, hour_start)
    LEFT JOIN (SELECT {_CITY_HOUR}, sum(abs(change))::BIGINT AS bikes_moved,
                      sum(step_seconds)::BIGINT AS observed_seconds
               FROM ({assign_city_sql(STATION_SERIES, "ville")}) GROUP BY ALL) USING (city, hour_start)"""

_MOVE_RATE = "3600 * sum(bikes_moved) FILTER ({0}) / sum(observed_seconds) FILTER ({0})"

RAIN_EFFECT_ON_BIKES = f"""
    SELECT city, count(*) FILTER (is_rainy) AS rainy_hours,
           count(*) FILTER (NOT is_rainy) AS dry_hours,
           {_MOVE_RATE.format("is_rainy")} AS rainy_rate,
           {_MOVE_RATE.format("NOT is_rainy")} AS dry_rate,
           100 * (rainy_rate - dry_rate) / nullif(dry_rate, 0) AS change_pct
    FROM ({CROSS_CITY_HOURLY}) WHERE is_rainy IS NOT NULL AND observed_seconds > 0 GROUP BY city"""

POLLUTION_EFFECT_ON_BIKES = f"""
    SELECT city, count(*) FILTER (is_high) AS polluted_hours,
           count(*) FILTER (NOT is_high) AS clean_hours,
           {_MOVE_RATE.format("is_high")} AS polluted_rate,
           {_MOVE_RATE.format("NOT is_high")} AS clean_rate,
           100 * (polluted_rate - clean_rate) / nullif(clean_rate, 0) AS change_pct
    FROM (SELECT *, round(avg_pm25, 10) > 15 AS is_high FROM ({CROSS_CITY_HOURLY}))
    WHERE is_high IS NOT NULL AND observed_seconds > 0 GROUP BY city"""

CYCLING_WEATHER_BANDS = f"""
    SELECT CASE WHEN avg_temperature < 15 THEN 'cool' WHEN avg_temperature <= 22 THEN 'mild'
                WHEN avg_temperature <= 25 THEN 'warm' ELSE 'hot' END AS temp_band,
           CASE WHEN avg_wind_speed < 3 THEN 'calm' WHEN avg_wind_speed < 6 THEN 'moderate'
                ELSE 'windy' END AS wind_band,
           count(*) AS city_hours, {_MOVE_RATE.format("true")} AS move_rate,
           avg(avg_usage_pressure) AS mean_usage
    FROM ({CROSS_CITY_HOURLY})
    WHERE avg_temperature + avg_wind_speed IS NOT NULL AND observed_seconds > 0 GROUP BY ALL"""

AIR_READINGS_WITH_WEATHER = f"""
    WITH instants AS MATERIALIZED (
        SELECT city, timestamp AS weather_time, avg(temperature) AS temperature,
               avg(wind_speed) AS wind_speed, avg(pressure) AS pressure
        FROM ({CITY_WEATHER}) WHERE temperature + wind_speed + pressure IS NOT NULL GROUP BY ALL)
    SELECT source_file, site_no, sensor_no, air.city, pollutant, value, timestamp,
           fresh.* EXCLUDE (city)
    FROM ({AIR_SILVER}) AS air
    ASOF LEFT JOIN instants AS latest ON latest.city = air.city AND latest.weather_time <= timestamp
    LEFT JOIN instants AS fresh ON fresh.city = air.city
        AND fresh.weather_time = latest.weather_time
     AND fresh.weather_time >= timestamp - INTERVAL 6 HOUR"""

_KM_APART = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")

CYCLIST_EXPOSURE = f"""
    WITH starts AS (
        SELECT * FROM ({BIKE_STATION_FLOWS})
        JOIN (SELECT station_id, date, arg_max(latitude, timestamp) AS latitude,
                     arg_max(longitude, timestamp) AS longitude
              FROM ({STATION_SERIES}) GROUP BY ALL) USING (station_id, date)
        WHERE departures > 0),
    sites AS (
        SELECT timestamp::DATE AS date, latitude, longitude, avg(value) AS avg_pm25,
               {exact_sum("value")} > 15 * count(*) AS exposed
        FROM ({AIR_SILVER}) WHERE pollutant = 'pm25' AND latitude + longitude IS NOT NULL
        GROUP BY ALL)
    SELECT station_id, a.date, departures,
           CASE WHEN b.date IS NOT NULL THEN {_KM_APART} END AS distance_km, avg_pm25, exposed
    FROM starts AS a LEFT JOIN sites AS b ON a.date = b.date AND {_KM_APART} <= 30
    QUALIFY row_number() OVER (
        PARTITION BY station_id, a.date ORDER BY distance_km, b.latitude, b.longitude) = 1"""

LAKE_FULL_REFRESH = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for layer, name, query in [
        ("silver", "weather", weather_sql.WEATHER_SILVER),
        ("silver", "bikes", bikes_sql.BIKE_SILVER),
        ("silver", "air", AIR_SILVER),
        ("gold", "anomalies_temperature", weather_sql.TEMPERATURE_ANOMALIES),
        ("gold", "correlation_meteo_visibilite", weather_sql.WEATHER_CORRELATION),
        ("gold", "evolution_saisonniere", weather_sql.SEASONAL_TEMPERATURE),
        ("gold", "jours_extremes", weather_sql.EXTREME_DAYS),
        ("gold", "taux_par_station", bikes_sql.STATION_FILL_RANKING),
        ("gold", "stations_vides", bikes_sql.EMPTY_STATIONS),
        ("gold", "stations_saturees", bikes_sql.FULL_STATIONS),
        ("gold", "pics_horaires", bikes_sql.BIKE_HOURLY_PROFILE),
        ("gold", "desequilibre_ville", bikes_sql.CITY_IMBALANCE),
        ("gold", "daily_aggregates", AIR_GOLD_DAILY),
        ("gold", "merged_daily", CROSS_CITY_DAILY),
    ]
)

_FIRST_SILVER = {
    "weather": weather_sql.WEATHER_SILVER,
    "bikes": bikes_sql.BIKE_SILVER,
    "air": AIR_SILVER,
}
_UPDATED_FEEDS = [
    ("weather", "weather_obs", "weather_archive", "temperature", WEATHER_SILVER_UPSERT),
    (
        "bikes",
        "bike_readings",
        "bike_files",
        "bikes_available",
        bikes_sql.BIKE_SILVER_UPSERT,
    ),
    ("air", "air_snapshots", "air_files", "value", MERGED_AIR_SILVER),
]


def _file_totals_sql(silver_sql: str, measure_col: str) -> str:
    return f"""
        SELECT source_file, count(*) AS row_count, {exact_sum(measure_col)}::DOUBLE AS value_sum
        FROM ({silver_sql}) GROUP BY source_file"""


LAKE_RECONCILIATION = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, source_file,
           sum(due)::BIGINT AS expected_rows, sum(held)::BIGINT AS found_rows,
           CASE WHEN found_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'unexpected'
                WHEN bool_and(due = held) THEN 'equal' ELSE 'different' END AS status
    FROM (SELECT * EXCLUDE (is_due), count_if(is_due) AS due, count_if(NOT is_due) AS held
          FROM (SELECT *, true AS is_due FROM ({updated_sql})
                UNION ALL BY NAME SELECT *, false AS is_due FROM ({_FIRST_SILVER[feed]}))
          GROUP BY ALL)
    GROUP BY source_file""" for feed, *_, updated_sql in _UPDATED_FEEDS)

LAKE_REDELIVERY_REFRESH = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, source_file,
           CASE WHEN source_file NOT IN (SELECT source_file FROM {files_table}) THEN 'landed'
                WHEN source_file NOT IN (SELECT source_file FROM {history_table}) THEN 'new'
                ELSE 'redelivered' END AS origin,
           row_count, value_sum
    FROM ({_file_totals_sql(updated_sql, measure_col)})"""
    for feed, history_table, files_table, measure_col, updated_sql in _UPDATED_FEEDS
)

LAKE_CORRECTION_ROLLBACK = " UNION ALL ".join(
    f"""(
    WITH updated AS MATERIALIZED ({_file_totals_sql(updated_sql, measure_col)}),
    undone AS (SELECT source_file FROM {history_table} INTERSECT SELECT source_file FROM {files_table}),
    restored AS (
        FROM updated ANTI JOIN undone USING (source_file)
        UNION ALL FROM ({_file_totals_sql(_FIRST_SILVER[feed], measure_col)})
                  SEMI JOIN undone USING (source_file))
    SELECT '{feed}' AS feed, source_file,
           coalesce(updated.row_count, 0) AS rows_before, updated.value_sum AS sum_before,
           coalesce(restored.row_count, 0) AS rows_after, restored.value_sum AS sum_after
    FROM updated FULL JOIN restored USING (source_file))"""
    for feed, history_table, files_table, measure_col, updated_sql in _UPDATED_FEEDS
)

STREET_POLLUTION_DAILY = f"""
    WITH placed AS (FROM street_nodes WHERE isfinite(latitude) AND isfinite(longitude)),
    segments AS (
        SELECT edge_id, length_m, (a.latitude + b.latitude) / 2 AS lat,
               (a.longitude + b.longitude) / 2 AS lon
        FROM street_edges
        JOIN placed a ON a.node_id = from_node JOIN placed b ON b.node_id = to_node
        WHERE length_m > 0),
    sites AS (
        SELECT timestamp::DATE AS date, latitude, longitude, avg(value) AS level
        FROM ({STREET_READINGS})
        WHERE pollutant = 'pm25' AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
    SELECT edge_id, date, latitude AS site_latitude, longitude AS site_longitude,
           level AS avg_pm25, level * length_m / 1000 AS exposure
    FROM (SELECT *, {distance_km("lat", "lon", "latitude", "longitude")} AS km FROM segments, sites)
    WHERE km <= 30
    QUALIFY row_number() OVER (PARTITION BY edge_id, date ORDER BY km, latitude, longitude) = 1"""
