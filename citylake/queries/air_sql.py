"""The air-quality queries in DuckDB SQL, over views named after the landed tables."""

from citylake.queries.common_sql import (
    CITY_CENTRES,
    divide_half_even,
    exact_sum,
    finite_or_null,
    iso_time,
    assign_city_sql,
)

_THRESHOLDS = {"pm25": 15, "pm10": 45, "no2": 25, "o3": 100, "co": 4000}
_MEANS = ", ".join(f"avg_{code}" for code in _THRESHOLDS)
_EPISODE_LIMIT = (
    "CASE pollutant WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 END"
)
_FIGURES = (
    "avg(value) AS avg_value, max(value) AS max_value, count(*) AS measurement_count"
)


def _sites_sql(documents: str) -> str:
    sites_sql = f"""
        SELECT source_file, bronze_date, site_no, site.location.id AS location_id,
               site.location.locality AS place, site.sensors AS sensors,
               {finite_or_null("site.location.coordinates.latitude")} AS latitude,
               {finite_or_null("site.location.coordinates.longitude")} AS longitude
        FROM (SELECT source_file, bronze_date, unnest(results) AS site,
                     (generate_subscripts(results, 1) - 1)::INT AS site_no FROM {documents})"""
    return assign_city_sql(sites_sql, "place")


def _validated_sql(documents: str) -> str:
    return rf"""
        SELECT source_file, site_no, sensor_no, bronze_date, sensor.id AS sensor_id,
               [code FOR code IN {list(_THRESHOLDS)}
                IF contains(replace(lower(sensor.parameter.name), '.', ''), code)][1] AS pollutant,
               CASE WHEN regexp_full_match(sensor.value,
                                           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN {finite_or_null("try_cast(sensor.value AS DOUBLE)")} END AS value,
               coalesce(sensor.parameter.units, '') AS unit, latitude, longitude,
               date_trunc('second', coalesce({iso_time("sensor.datetime")}, bronze_date))
                   AS timestamp,
               city,
               CASE WHEN pollutant IS NULL THEN 'no_pollutant' WHEN value IS NULL THEN 'no_value'
                    WHEN value < 0 OR value > 1000 THEN 'out_of_range' ELSE 'valid' END AS status
        FROM (SELECT *, unnest(sensors) AS sensor,
                     (generate_subscripts(sensors, 1) - 1)::INT AS sensor_no
              FROM ({_sites_sql(documents)}))"""


def _cleaned_sql(documents: str) -> str:
    return f"""
        SELECT * EXCLUDE (status) FROM ({_validated_sql(documents)})
        WHERE status = 'valid' AND city <> 'unknown'
        QUALIFY row_number() OVER (
            PARTITION BY source_file, sensor_id, pollutant, timestamp
            ORDER BY site_no, sensor_no) = 1"""


def _pollutant_daily_sql(readings_sql: str) -> str:
    return f"""
        SELECT city, timestamp::DATE AS date, pollutant, {_FIGURES}, {exact_sum("value")} AS total,
               coalesce(total > count(*) * {_EPISODE_LIMIT}, false) AS threshold_exceeded
        FROM ({readings_sql}) GROUP BY 1, 2, 3"""


def _daily_sql(readings_sql: str, extra_columns: str = "") -> str:
    mean_columns = ", ".join(
        f"max(avg_value) FILTER (pollutant = '{p}') AS avg_{p}" for p in _THRESHOLDS
    )
    return f"""
        SELECT date, city, {mean_columns},
               bool_or(threshold_exceeded) AS pollution_episode_flag {extra_columns}
        FROM ({_pollutant_daily_sql(readings_sql)}) GROUP BY date, city"""


AIR_SNAPSHOT_LANDING = """
    SELECT source_file, bronze_date, coalesce(len(results), 0) AS site_count,
           coalesce(list_sum([len(site.sensors) FOR site IN results]), 0)::BIGINT AS sensor_count,
           coalesce(list_sum([list_count([s.value FOR s IN site.sensors])
                              FOR site IN results]), 0)::BIGINT AS value_count
    FROM air_snapshots"""

AIR_SITE_CITIES = f"""
    SELECT source_file, site_no, location_id, city, matched_by, distance_km
    FROM ({_sites_sql("air_snapshots")})"""

CHECKED_READINGS = _validated_sql("air_snapshots")

AIR_READING_CHECKS = f"""
    SELECT * EXCLUDE (bronze_date, latitude, longitude, city) FROM ({CHECKED_READINGS})"""

AIR_SILVER = _cleaned_sql("air_snapshots")

READABLE_DOCUMENTS = """
    SELECT source_file, bronze_date, from_json(document -> 'results', '[{
        "location": {"id": "BIGINT", "locality": "VARCHAR",
                     "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"}},
        "sensors": [{"id": "VARCHAR", "parameter": {"name": "VARCHAR", "units": "VARCHAR"},
                     "value": "VARCHAR", "datetime": "VARCHAR"}]}]') AS results
    FROM (SELECT *, try_cast(content AS JSON) AS document FROM air_files)
    WHERE ends_with(source_file, '.json') AND json_type(document) = 'OBJECT'"""

AIR_JSON_TO_SILVER = _cleaned_sql(f"({READABLE_DOCUMENTS})")

POLLUTANT_DAILY = f"SELECT * EXCLUDE (total) FROM ({_pollutant_daily_sql(AIR_SILVER)})"

AIR_GOLD_DAILY = _daily_sql(AIR_SILVER)

STREET_READINGS = f"FROM ({AIR_SILVER}) UNION ALL FROM ({_cleaned_sql('street_air')})"

MERGED_AIR_SILVER = f"""
    WITH arriving AS MATERIALIZED ({AIR_JSON_TO_SILVER})
    FROM ({AIR_SILVER}) ANTI JOIN arriving USING (source_file, city) UNION ALL FROM arriving"""

AIR_GOLD_LATE_MERGE = f"""
    WITH earlier AS MATERIALIZED ({AIR_SILVER}), arriving AS MATERIALIZED ({AIR_JSON_TO_SILVER}),
    merged AS (FROM earlier ANTI JOIN arriving USING (source_file, city) UNION ALL FROM arriving),
    changed AS (FROM earlier SEMI JOIN arriving USING (source_file, city) UNION ALL FROM arriving)
    SELECT *, EXISTS (FROM changed WHERE city = gold.city AND timestamp::DATE = gold.date)
               AS refreshed
    FROM ({_daily_sql("FROM merged")}) AS gold"""

_SAME_MEANS = " AND ".join(
    f"abs(coalesce(gold.avg_{code}, -1) - coalesce(due.avg_{code}, -1)) < 1e-10"
    for code in _THRESHOLDS
)

AIR_GOLD_DRIFT = f"""
    SELECT city, date,
           CASE WHEN gold.city IS NULL THEN 'missing' WHEN due.city IS NULL THEN 'unexpected'
                WHEN {_SAME_MEANS} THEN 'equal' ELSE 'different' END AS status
    FROM ({AIR_GOLD_DAILY}) AS gold
    FULL JOIN ({_daily_sql(MERGED_AIR_SILVER)}) AS due USING (city, date)"""

AIR_HOURLY_PROFILE = f"""
    SELECT city, pollutant, hour(timestamp)::INT AS heure, {_FIGURES},
           avg(value) / nullif(any_value(overall), 0) AS relative_level
    FROM (SELECT *, avg(value) OVER (PARTITION BY city, pollutant) AS overall FROM ({AIR_SILVER}))
    GROUP BY ALL"""

AIR_HOTSPOT_SITES = f"""
    SELECT pollutant,
           row_number() OVER (
               PARTITION BY pollutant ORDER BY round(avg(value), 10) DESC, city, latitude, longitude
           ) AS rank_no,
           city, latitude, longitude, {_FIGURES}
    FROM ({AIR_SILVER}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY pollutant, city, latitude, longitude HAVING count(*) >= 24 QUALIFY rank_no <= 10"""

AIR_ROLLING_DAY_MEANS = f"""
    WITH readings AS MATERIALIZED (
        SELECT *, date_trunc('hour', timestamp) AS hour FROM ({AIR_SILVER})
        WHERE sensor_id IS NOT NULL)
    SELECT sensor_id, pollutant, hour_start, avg(value) AS rolling_mean,
           count(*) AS measurement_count,
           count(DISTINCT hour) AS hours_covered,
           coalesce({exact_sum("value")} > count(*) * {_EPISODE_LIMIT}, false) AS threshold_exceeded
    FROM (SELECT DISTINCT sensor_id, pollutant, hour AS hour_start FROM readings)
    JOIN readings USING (sensor_id, pollutant)
    WHERE hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start GROUP BY 1, 2, 3"""


def _ratio(code: str, threshold: int) -> str:
    pct_tenths = divide_half_even(
        "replace(total::VARCHAR, '.', '')::HUGEINT",
        f"measurement_count::HUGEINT * {threshold * 10**9}",
    )
    return f"max({pct_tenths} / 10) FILTER (pollutant = '{code}') AS avg_{code}_ratio"


_INDEX_COLUMNS = f""",
    upper(city[1]) || city[2:] AS city_label,
    {", ".join(_ratio(*item) for item in _THRESHOLDS.items())},
    greatest({", ".join(f"avg_{code}_ratio" for code in _THRESHOLDS)}) AS aqi_score"""

AIR_QUALITY_INDEX = _daily_sql(AIR_SILVER, _INDEX_COLUMNS)

AIR_REPORT = f"""
    SELECT row_number() OVER (ORDER BY aqi_score DESC, city_label, date) AS rank_no,
           city_label AS ville,
           date, {", ".join(f"avg_{code} AS {code}" for code in _THRESHOLDS)}, aqi_score AS aqi_pct,
           if(pollution_episode_flag, 'OUI', 'NON') AS episode
    FROM ({AIR_QUALITY_INDEX})"""

AQI_RANKING = f"""
    SELECT row_number() OVER (ORDER BY aqi_score, city, date) AS rank_no, city, city_label, date,
           aqi_score, if(pollution_episode_flag, 'EPISODE', 'OK') AS status
    FROM ({AIR_QUALITY_INDEX})"""

WORST_DAY_PER_CITY = f"""
    SELECT city, city_label, date, aqi_score, {_MEANS}, pollution_episode_flag
    FROM ({AIR_QUALITY_INDEX})
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY aqi_score DESC, date) = 1"""

POLLUTION_EPISODE_RUNS = f"""
    SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
           max(aqi_score) AS peak_score, first(date ORDER BY aqi_score DESC, date) AS peak_date
    FROM (SELECT *, date - (rank() OVER (PARTITION BY city ORDER BY date))::INT AS run
          FROM ({AIR_QUALITY_INDEX}) WHERE pollution_episode_flag)
    GROUP BY city, run"""

_LEVELS = f"""
    SELECT city, city_label, date, position, code, label, seuil, [{_MEANS}][position] AS valeur
    FROM ({AIR_QUALITY_INDEX}),
         (VALUES (1, 'pm25', 'PM2.5', 15), (2, 'pm10', 'PM10', 45), (3, 'no2', 'NO2', 25),
                 (4, 'o3', 'O3', 100), (5, 'co', 'CO', 4000)) AS p(position, code, label, seuil)"""

POLLUTANT_LEVELS = f"""
    SELECT row_number()
               OVER (ORDER BY label, round(valeur, 9) DESC NULLS LAST, city_label, date) AS rank_no,
           city_label, date, 'avg_' || code AS polluant, valeur, label, seuil
    FROM ({_LEVELS}) WHERE code <> 'co'"""

POLLUTION_MAP_POINTS = f"""
    SELECT city, city_label, date, lat::DOUBLE AS lat, lon::DOUBLE AS lon, label AS polluant,
           valeur, seuil,
           CASE WHEN valeur IS NOT NULL THEN least(valeur / seuil * 40 + 8, 80) END AS taille
    FROM ({_LEVELS}) JOIN {CITY_CENTRES} ON centre.name = city WHERE code <> 'co'"""

THRESHOLD_PROFILE = f"""
    SELECT city, date, label, valeur / seuil * 100 AS pct_of_threshold FROM ({_LEVELS})"""

DOMINANT_POLLUTANT = f"""
    SELECT city, code AS pollutant, avg(valeur / seuil * 100) AS mean_pct, count(*) AS day_count
    FROM ({_LEVELS}) WHERE valeur IS NOT NULL GROUP BY city, code, position
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(mean_pct, 9) DESC, position) = 1"""

_SCORES = ", ".join(
    f"(avg_{p} - avg(avg_{p}) OVER ()) / (stddev_samp(avg_{p}) OVER () + 1e-9) AS z_{p}"
    for p in _THRESHOLDS
)

POLLUTANT_ZSCORES = f"SELECT city, date, {_SCORES} FROM ({AIR_GOLD_DAILY})"
