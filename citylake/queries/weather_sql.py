"""The weather queries in DuckDB SQL, over views named after the landed tables."""

from citylake.queries.common_sql import (
    correlation_matrix,
    exact_sum,
    finite_or_null,
    iso_time,
    assign_city_sql,
)

_KINDS = ("gel", "canicule", "tempete", "fortes_pluies", "brouillard")
_MEASURES = (
    "temperature, wind_direction, wind_speed, pressure, precipitation, visibility"
)
_DAYS_PER_KIND = ", ".join(f"count(*) FILTER ({kind}) AS {kind}" for kind in _KINDS)
_USAF = "lpad(usaf, greatest(length(usaf), 6)::INT, '0')"
_WBAN = "lpad(wban, greatest(length(wban), 5)::INT, '0')"


def _packed_field_sql(field: str, position: int) -> str:
    token = f"trim(split_part({field}, ',', {position + 1}), ' ')"
    return f"(CASE WHEN regexp_full_match({token}, '[+-]?[0-9]{{1,9}}') THEN {token}::INT END)"


def _decoded_sql(lines: str) -> str:
    is_wind_valid = f"{_packed_field_sql('wnd', 0)} IS NOT NULL AND {_packed_field_sql('wnd', 3)} IS NOT NULL"
    return f"""
        SELECT source_file, row_no, station AS station_id, {iso_time("date")} AS timestamp,
               nullif({_packed_field_sql("tmp", 0)}, 9999) / 10 AS temperature,
               CASE WHEN {is_wind_valid} THEN nullif({_packed_field_sql("wnd", 0)}, 999) END AS wind_direction,
               CASE WHEN {is_wind_valid}
                   THEN nullif({_packed_field_sql("wnd", 3)}, 9999) / 10 END AS wind_speed,
               nullif({_packed_field_sql("slp", 0)}, 99999) / 10 AS pressure,
               nullif({_packed_field_sql("aa1", 1)}, 9999) / 10 AS precipitation,
               nullif({_packed_field_sql("vis", 0)}, 999999) AS visibility
        FROM {lines}"""


def _cleaned_sql(lines: str) -> str:
    return f"""
        SELECT source_file, station_id, timestamp, {_MEASURES} FROM ({_decoded_sql(lines)})
        WHERE station_id <> '' AND timestamp IS NOT NULL
        QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, station_id, timestamp)"""


def _unpivot_sql(name: str, table_sql: str, keys: tuple[str, ...]) -> str:
    return f"""
        SELECT '{name}' AS gold_table, row_key, measure, value
        FROM (SELECT concat_ws('|', {", ".join(keys)}) AS row_key,
                     COLUMNS(* EXCLUDE ({", ".join(keys)}))::DOUBLE FROM ({table_sql}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))"""


WEATHER_ARCHIVE_DOWNLOAD = f"""
    WITH wanted AS (
        SELECT DISTINCT {_USAF} || '-' || {_WBAN} AS station_file_id, year::INT AS year,
               year || '/' || replace(station_file_id, '-', '') || '.csv' AS source_file
        FROM station_catalog, range(2020, 2026) AS years(year)
        WHERE trim(ctry, ' ') = 'FR' AND usaf IS NOT NULL AND wban IS NOT NULL)
    SELECT *, CASE WHEN source_file IN (SELECT source_file FROM weather_obs) THEN 'skipped'
                   WHEN source_file IN (SELECT source_file FROM weather_archive
                                        WHERE content IS NOT NULL) THEN 'downloaded'
                   ELSE 'unavailable' END AS status
    FROM wanted"""

WEATHER_MISSING_FILES = f"""
    SELECT * EXCLUDE (status) FROM ({WEATHER_ARCHIVE_DOWNLOAD}) WHERE status <> 'skipped'"""

DECODED_LINES = _decoded_sql("weather_obs")

WEATHER_DECODE = f"SELECT source_file, row_no, {_MEASURES} FROM ({DECODED_LINES})"

WEATHER_SILVER = _cleaned_sql("weather_obs")

READABLE_CSV_LINES = r"""
    SELECT * FROM (
        SELECT source_file, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
        FROM (SELECT source_file, regexp_split_to_array(content, '\r?\n') AS lines
              FROM weather_archive WHERE regexp_matches(content, '\S')))
    WHERE line <> ''
    QUALIFY bool_and(regexp_full_match(line, '([^"]|"[^"]*")*')) OVER (PARTITION BY source_file)"""

_CSV_COLUMNS = ", ".join(
    f"nullif(fields[list_position(header, '{name.upper()}')], '') AS {name}"
    for name in ("station", "date", "tmp", "wnd", "slp", "aa1", "vis")
)

_CSV_ROWS = rf"""(
    WITH lines AS (
        SELECT source_file, row_no,
               row_no = min(row_no) OVER (PARTITION BY source_file) AS is_header,
               [CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
                FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')] AS fields
        FROM ({READABLE_CSV_LINES})),
    headers AS (
        SELECT source_file, [upper(trim(name)) FOR name IN fields] AS header FROM lines
        WHERE is_header)
    SELECT source_file, row_no, {_CSV_COLUMNS}
    FROM lines JOIN headers USING (source_file) WHERE NOT is_header)"""

WEATHER_CSV_TO_SILVER = _cleaned_sql(_CSV_ROWS)

WEATHER_SILVER_UPSERT = f"""
    WITH arriving AS MATERIALIZED ({WEATHER_CSV_TO_SILVER})
    SELECT * FROM ({WEATHER_SILVER}) WHERE source_file NOT IN (SELECT source_file FROM arriving)
    UNION ALL SELECT * FROM arriving"""

TEMPERATURE_OUTLIER_FLAGS = f"""
    SELECT *, coalesce(abs(temperature - month_mean) > 2 * month_std + 1e-11, false)
               AS anomalie_temp
    FROM (SELECT source_file, station_id, timestamp, temperature, month(timestamp)::INT AS month,
                 avg(temperature) OVER same_month AS month_mean,
                 stddev_samp(temperature) OVER same_month AS month_std
          FROM ({WEATHER_SILVER}) WHERE temperature IS NOT NULL
          WINDOW same_month AS (PARTITION BY month(timestamp)))"""

TEMPERATURE_ANOMALIES = f"""
    SELECT year(timestamp)::INT AS year, month, count(*) AS nb_anomalies,
           min(temperature) AS temp_min, max(temperature) AS temp_max, avg(temperature) AS temp_moy
    FROM ({TEMPERATURE_OUTLIER_FLAGS}) WHERE anomalie_temp GROUP BY ALL"""

ANOMALIES_BY_MONTH = f"SELECT month, year, nb_anomalies FROM ({TEMPERATURE_ANOMALIES})"

_MONTH_COLUMNS = ", ".join(
    f"max(nb_anomalies) FILTER (month = {m}) AS m{m:02d}" for m in range(1, 13)
)

ANOMALY_CALENDAR = (
    f"SELECT year, {_MONTH_COLUMNS} FROM ({TEMPERATURE_ANOMALIES}) GROUP BY year"
)

WEATHER_CORRELATION = correlation_matrix(
    f"FROM ({WEATHER_SILVER}) WHERE temperature + wind_speed + pressure + visibility IS NOT NULL",
    ("temperature", "wind_speed", "pressure", "visibility"),
)

SEASONAL_TEMPERATURE = f"""
    SELECT year(timestamp)::INT AS year,
           CASE WHEN month(timestamp) IN (12, 1, 2) THEN 'Hiver'
                WHEN month(timestamp) <= 5 THEN 'Printemps'
                WHEN month(timestamp) <= 8 THEN 'Été' ELSE 'Automne' END AS saison,
           avg(temperature) AS temp_moyenne, min(temperature) AS temp_min,
           max(temperature) AS temp_max, count(*) AS nb_mesures
    FROM ({WEATHER_SILVER}) WHERE temperature IS NOT NULL GROUP BY ALL"""

SEASONAL_TREND = f"""
    SELECT row_number() OVER (
               ORDER BY year, list_position(['Hiver', 'Printemps', 'Été', 'Automne'], s.saison)
           ) AS rank_no,
           year, strip_accents(s.saison) AS saison, temp_moyenne
    FROM ({SEASONAL_TEMPERATURE}) AS s"""


def _extreme_days_sql(keys: str) -> str:
    return f"""
        SELECT *, coalesce(temp_min < 0, false) AS gel, coalesce(temp_max > 35, false) AS canicule,
               coalesce(vent_max > 20, false) AS tempete, precip_total > 20 AS fortes_pluies,
               coalesce(visibilite_min < 1000, false) AS brouillard, true AS jour_extreme
        FROM (SELECT {keys}, max(temperature) AS temp_max, min(temperature) AS temp_min,
                     max(wind_speed) AS vent_max,
                     round(coalesce(sum(precipitation), 0), 1) AS precip_total,
                     min(visibility) AS visibilite_min
              FROM ({WEATHER_SILVER}) GROUP BY ALL)
        WHERE {" OR ".join(_KINDS)}"""


EXTREME_DAYS = _extreme_days_sql("timestamp::DATE AS date")

EXTREME_DAYS_BY_STATION = _extreme_days_sql("station_id, timestamp::DATE AS date")

EXTREME_DAY_COUNTS = f"""
    SELECT kind, nb_jours FROM (SELECT {_DAYS_PER_KIND} FROM ({EXTREME_DAYS}))
    UNPIVOT (nb_jours FOR kind IN ({", ".join(_KINDS)}))"""

EXTREME_DAYS_BY_YEAR = f"""
    SELECT year(date)::INT AS year, {_DAYS_PER_KIND} FROM ({EXTREME_DAYS}) GROUP BY ALL"""

WEATHER_SPELLS = f"""
    SELECT station_id, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
           min(temp_min) AS temp_min, max(temp_max) AS temp_max
    FROM (SELECT *, date - (rank() OVER (PARTITION BY station_id, kind ORDER BY date))::INT AS run
          FROM ({EXTREME_DAYS_BY_STATION}) UNPIVOT (holds FOR kind IN ({", ".join(_KINDS)}))
          WHERE holds)
    GROUP BY station_id, kind, run HAVING count(*) >= 3"""

WEATHER_GOLD_BUILD = " UNION ALL ".join(
    [
        _unpivot_sql("anomalies_temperature", TEMPERATURE_ANOMALIES, ("year", "month")),
        _unpivot_sql(
            "correlation_meteo_visibilite", WEATHER_CORRELATION, ("variable",)
        ),
        _unpivot_sql("evolution_saisonniere", SEASONAL_TEMPERATURE, ("year", "saison")),
        _unpivot_sql("jours_extremes", EXTREME_DAYS, ("date",)),
    ]
)

WEATHER_REPORT = f"""
    SELECT year, coalesce(nb_anomalies, 0) AS nb_anomalies,
           coalesce(abnormal_months, 0) AS abnormal_months, hiver, printemps, ete, automne,
           {", ".join(f"coalesce({kind}, 0) AS {kind}" for kind in _KINDS)}
    FROM (SELECT year, sum(nb_anomalies)::BIGINT AS nb_anomalies, count(*) AS abnormal_months
          FROM ({TEMPERATURE_ANOMALIES}) GROUP BY year)
    FULL JOIN (SELECT year, max(temp_moyenne) FILTER (saison = 'Hiver') AS hiver,
                      max(temp_moyenne) FILTER (saison = 'Printemps') AS printemps,
                      max(temp_moyenne) FILTER (saison = 'Été') AS ete,
                      max(temp_moyenne) FILTER (saison = 'Automne') AS automne
               FROM ({SEASONAL_TEMPERATURE}) GROUP BY year) USING (year)
    FULL JOIN ({EXTREME_DAYS_BY_YEAR}) USING (year)"""

_LISTED_STATIONS = f"""
    SELECT {_USAF} || {_WBAN} AS station_id, {finite_or_null("latitude")} AS latitude,
           {finite_or_null("longitude")} AS longitude, '' AS place
    FROM station_catalog WHERE usaf IS NOT NULL AND wban IS NOT NULL"""

WEATHER_STATION_CITIES = f"""
    SELECT station_id, city, distance_km FROM ({assign_city_sql(_LISTED_STATIONS, "place")})
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY distance_km NULLS LAST,
                 list_position(['paris', 'lyon', 'marseille', 'toulouse', 'bordeaux', 'lille'],
                               city)
    ) = 1"""

CITY_WEATHER = f"""
    SELECT * FROM ({WEATHER_SILVER}) JOIN ({WEATHER_STATION_CITIES}) USING (station_id)
    WHERE city <> 'unknown'"""

WEATHER_CITY_DAILY = f"""
    SELECT * EXCLUDE (is_rainy),
           coalesce(avg_temperature > 28, false) AS is_extreme_hot,
           coalesce(avg_temperature < 0, false) AS is_extreme_cold,
           coalesce(avg_wind_speed > 12, false) AS is_extreme_wind,
           avg_temperature - avg(avg_temperature)
               OVER (PARTITION BY city, month(date)) AS temp_anomaly,
           is_rainy
    FROM (SELECT timestamp::DATE AS date, city,
                 {exact_sum("temperature")} / count(temperature) AS avg_temperature,
                 max(temperature) AS max_temperature, min(temperature) AS min_temperature,
                 {exact_sum("wind_speed")} / count(wind_speed) AS avg_wind_speed,
                 max(wind_speed) AS max_wind_speed, avg(pressure) AS avg_pressure,
                 avg(visibility) AS avg_visibility,
                 coalesce(max(precipitation) > 0, false) AS is_rainy
          FROM ({CITY_WEATHER}) GROUP BY ALL)"""

_SMOOTH = ("temperature", "wind_speed", "pressure", "visibility")
_BY_MEASURE = ", ".join(
    f"max(value) FILTER (measure = '{name}') AS {name}" for name in _SMOOTH
)

WEATHER_HOURLY_SERIES = f"""
    WITH readings AS (
        SELECT station_id, timestamp, measure, round(arg_min(value, source_file) * 10) AS tenths
        FROM (SELECT *, unnest({list(_SMOOTH)}) AS measure,
                     unnest([{", ".join(_SMOOTH)}]) AS value
              FROM ({WEATHER_SILVER}))
        WHERE value IS NOT NULL GROUP BY ALL),
    hours AS (
        SELECT DISTINCT station_id, measure,
               date_trunc('hour', timestamp) + to_hours(later) AS hour_start
        FROM readings, range(7) AS steps(later)),
    points AS (
        SELECT hours.*, epoch_us(hour_start) - epoch_us(a.timestamp) AS since,
               epoch_us(b.timestamp) - epoch_us(hour_start) AS until,
               if(since = 0, a.tenths, (a.tenths * until + b.tenths * since) / (since + until)) / 10
                   AS value
        FROM hours
        ASOF JOIN readings a ON a.station_id = hours.station_id AND a.measure = hours.measure
                            AND a.timestamp <= hour_start
        ASOF JOIN readings b ON b.station_id = hours.station_id AND b.measure = hours.measure
                            AND b.timestamp >= hour_start
        WHERE b.timestamp - a.timestamp <= INTERVAL 6 HOURS)
    SELECT station_id, hour_start, {_BY_MEASURE},
           (count(*) FILTER (since > 0))::INT AS interpolated_count
    FROM points GROUP BY ALL"""
