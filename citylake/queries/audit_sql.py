"""The audit queries in DuckDB SQL, over views named after the landed tables."""

from citylake import schemas
from citylake.queries import air_sql, bikes_sql, weather_sql


def _file_outcomes_sql(feed: str, files: str, readable: str, cleaned: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, source_file,
               CASE WHEN feed = 'air' AND NOT ends_with(source_file, '.json') THEN 'ignored'
                    WHEN source_file NOT IN (SELECT source_file FROM ({readable})) THEN 'error'
                    WHEN kept IS NULL THEN 'empty' ELSE 'cleaned' END AS status,
               coalesce(kept, 0) AS rows_kept
        FROM {files}
        LEFT JOIN (SELECT source_file, count(*) AS kept FROM ({cleaned}) GROUP BY ALL)
            USING (source_file)"""


BRONZE_FILE_AUDIT = " UNION ALL ".join(
    [
        _file_outcomes_sql(
            "weather",
            "weather_archive",
            weather_sql.READABLE_CSV_LINES,
            weather_sql.WEATHER_CSV_TO_SILVER,
        ),
        _file_outcomes_sql(
            "bikes",
            "bike_files",
            bikes_sql.READABLE_SNAPSHOTS,
            bikes_sql.BIKE_JSON_TO_SILVER,
        ),
        _file_outcomes_sql(
            "air", "air_files", air_sql.READABLE_DOCUMENTS, air_sql.AIR_JSON_TO_SILVER
        ),
    ]
)

BRONZE_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, source_file, 1 AS delivery, count(*) AS row_count,
           NULL::BIGINT AS bytes
    FROM {history_table} GROUP BY source_file
    UNION ALL
    SELECT '{feed}', source_file, if(source_file IN (SELECT source_file FROM {history_table}), 2, 1),
           NULL, strlen(content)
    FROM {schemas.FILE_TABLES[feed]} WHERE content IS NOT NULL"""
    for feed, history_table in schemas.FEED_TABLES.items()
)

DELIVERY_STATUS_COUNTS = f"""
    SELECT feed, status, count(*) AS file_count FROM ({BRONZE_FILE_AUDIT}) GROUP BY ALL"""

REJECTED_ROWS_AUDIT = f"""
    WITH readings AS (
        SELECT 'weather' AS feed, source_file, station_id AS id, NULL AS pollutant, timestamp,
               CASE WHEN coalesce(station_id, '') = '' THEN 'no_station'
                    WHEN timestamp IS NULL THEN 'bad_time' END AS rejection
        FROM ({weather_sql.DECODED_LINES})
        UNION ALL
        SELECT 'bikes', source_file, station_id, NULL, timestamp,
               CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                    WHEN total_docks IS NULL THEN 'no_counts' WHEN total_docks <= 0
                        THEN 'no_docks' END
        FROM ({bikes_sql.TYPED_READINGS})
        UNION ALL
        SELECT 'air', source_file, sensor_id, pollutant, timestamp,
               if(city = 'unknown', 'no_city', nullif(status, 'valid'))
        FROM ({air_sql.CHECKED_READINGS}))
    SELECT feed, outcome, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
    FROM (SELECT feed, coalesce(rejection, if(row_number() OVER copies = 1, 'kept', 'repeated'))
                     AS outcome
          FROM readings
          WINDOW copies AS (PARTITION BY feed, source_file, id, pollutant, timestamp, rejection))
    GROUP BY feed, outcome"""

CITY_COVERAGE = f"""
    SELECT layer, city, count(*) AS record_count, count(DISTINCT date) AS day_count,
           min(date) AS first_date, max(date) AS last_date,
           count(*) OVER (PARTITION BY layer) AS cities_in_layer
    FROM (SELECT 'air_silver' AS layer, city, timestamp::DATE AS date FROM ({air_sql.AIR_SILVER})
          UNION ALL SELECT 'air_gold_daily', city, date FROM ({air_sql.AIR_GOLD_DAILY})
          UNION ALL SELECT 'weather_city_daily', city, date FROM ({weather_sql.WEATHER_CITY_DAILY})
          UNION ALL SELECT 'bike_city_daily', city, date FROM ({bikes_sql.BIKE_CITY_DAILY}))
    GROUP BY layer, city"""

FEED_OUTAGES = f"""
    WITH times AS (
        FROM (SELECT 'weather' AS feed, station_id AS source_id, timestamp
              FROM ({weather_sql.WEATHER_SILVER})
              UNION SELECT 'bikes', station_id, timestamp FROM ({bikes_sql.BIKE_SILVER})
              UNION SELECT 'air', sensor_id, timestamp FROM ({air_sql.AIR_SILVER}))
        WHERE source_id IS NOT NULL AND timestamp IS NOT NULL),
    gaps AS (
        SELECT feed, source_id, timestamp AS last_seen,
               lead(timestamp) OVER (PARTITION BY feed, source_id ORDER BY timestamp) AS resumed_at,
               epoch_us(coalesce(resumed_at, max(timestamp) OVER (PARTITION BY feed)))
                   - epoch_us(timestamp) AS micros
        FROM times)
    SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds
    FROM gaps WHERE micros > 86400000000"""
