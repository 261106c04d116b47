"""DuckDB expressions shared by the SQL queries."""

CITY_CENTRES = """
    (VALUES (1, 'paris', 48.8566, 2.3522), (2, 'lyon', 45.7640, 4.8357),
            (3, 'marseille', 43.2965, 5.3698), (4, 'toulouse', 43.6047, 1.4442),
            (5, 'bordeaux', 44.8378, -0.5792), (6, 'lille', 50.6292, 3.0573)
    ) AS centre(priority, name, lat, lon)"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = f"""(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"""
    return f"(2 * 6371 * asin(sqrt(least(abs({haversine}), 1))))"


def iso_time(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp to UTC; fraction and offset are optional."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"[+-](0\d|1[0-7]):[0-5]\d"
    return f"""
        CASE WHEN regexp_full_match({expr}, '{datetime_pattern}Z?')
             THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)
             WHEN regexp_full_match({expr}, '{datetime_pattern}{offset_pattern}')
             THEN try_cast({expr}[:-7] AS TIMESTAMP)
                  - to_minutes(({expr}[-6] || '1')::INT
                               * ({expr}[-5:-4]::INT * 60 + {expr}[-2:]::INT))
        END"""


def divide_half_even(dividend: str, divisor: str) -> str:
    """Return SQL for exact integer division, rounded half to even. The divisor must be positive."""
    abs_numer = f"abs({dividend})::HUGEINT"
    denom = f"({divisor})::HUGEINT"
    rounds_up = f"2 * ({abs_numer} % {denom}) + ({abs_numer} // {denom}) % 2 > {denom}"
    return f"(sign({dividend}) * ({abs_numer} // {denom} + ({rounds_up})::INT))"


def exact_sum(expr: str) -> str:
    return f"sum(({expr})::VARCHAR::DECIMAL(28, 12))"


def assign_city_sql(points_sql: str, locality_col: str) -> str:
    """Return SQL that adds ``city``, ``matched_by`` and ``distance_km`` to ``points_sql``."""
    return f"""
        WITH points AS MATERIALIZED ({points_sql}),
        places AS (
            SELECT latitude, longitude, {locality_col} AS locality,
                   arg_min(centre.name, (km, priority)) FILTER (km <= 30) AS nearest,
                   min(km) FILTER (km <= 30) AS distance_km,
                   arg_min(centre.name, priority)
                       FILTER (contains(lower({locality_col}), centre.name)) AS named
            FROM (SELECT DISTINCT latitude, longitude, {locality_col} FROM points), {CITY_CENTRES},
                 LATERAL (SELECT {distance_km("latitude", "longitude", "lat", "lon")} AS km)
            GROUP BY ALL)
        SELECT points.*, coalesce(nearest, named, 'unknown') AS city, distance_km,
               CASE WHEN nearest IS NOT NULL THEN 'distance'
                    WHEN named IS NOT NULL THEN 'locality' ELSE 'none' END AS matched_by
        FROM points JOIN places
          ON points.latitude IS NOT DISTINCT FROM places.latitude
         AND points.longitude IS NOT DISTINCT FROM places.longitude
         AND points.{locality_col} IS NOT DISTINCT FROM places.locality"""


def correlation_matrix(source_sql: str, variables: tuple[str, ...]) -> str:
    def corr_sql(x: str, y: str) -> str:
        non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
        has_variance = " AND ".join(
            f"max({v}) {non_null} - min({v}) {non_null} > 1e-11" for v in (x, y)
        )
        return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END AS {y}"

    row_queries = [
        f"SELECT '{x}' AS variable, {', '.join(corr_sql(x, y) for y in variables)} FROM observations"
        for x in variables
    ]
    return f"WITH observations AS MATERIALIZED ({source_sql}) " + " UNION ALL ".join(
        row_queries
    )
