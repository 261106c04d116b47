"""Assignment of points to cities.

City centres are a short list of constants, so this is a projection with no join or shuffle. To
match points against a table of locations, use ``citylake.operators.spatial.nearest_within``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import CITIES, CITY_RADIUS_KM, UNKNOWN_CITY, City
from citylake.functions.geo import direction_dot_product, to_ecef_km, haversine_km
from citylake.operators.frames import with_columns_no_pushdown


def assign_nearest_city(
    points_df: DataFrame,
    cities: Sequence[City] = CITIES,
    max_km: float = CITY_RADIUS_KM,
) -> DataFrame:
    """Add the ``city`` nearest to ``latitude`` and ``longitude``, and its ``distance_km``.

    Ties go to the city listed first. If no centre is within ``max_km``, or the coordinates are not
    finite, the city is ``"unknown"`` and the distance is null.
    """
    point = F.col("latitude"), F.col("longitude")
    # The nearest centre is the one whose direction has the largest dot product with the point's
    # ECEF vector. This avoids per-city trigonometry; only the nearest city's distance is computed.
    dot_products = F.array(
        *[direction_dot_product(city.latitude, city.longitude) for city in cities]
    )
    nearest_index = F.array_position("_alignments", F.array_max("_alignments")).cast(
        "int"
    )
    city_name, *centre = (
        F.try_element_at(F.lit(list(field)), "_winner") for field in zip(*cities)
    )
    matched_df = (
        points_df.withColumns(to_ecef_km(*point))
        .withColumn("_alignments", dot_products)
        .withColumn("_winner", nearest_index)
    )
    is_within_radius = F.col("_km") <= max_km
    return with_columns_no_pushdown(
        matched_df, _km=haversine_km(*point, *centre)
    ).select(
        *points_df.columns,
        F.when(is_within_radius, city_name).otherwise(UNKNOWN_CITY).alias("city"),
        F.when(is_within_radius, F.col("_km")).alias("distance_km"),
    )


def resolve_city_by_locality(
    points_df: DataFrame,
    locality_column: str,
    cities: Sequence[City] = CITIES,
    exact: bool = False,
) -> DataFrame:
    """Replace an unknown ``city`` with the first of ``cities`` that matches ``locality_column``.

    Uses a case-insensitive substring match; with ``exact``, the whole trimmed value must match.
    """
    locality = F.lower(locality_column)
    name_matches = [
        F.when(
            F.trim(locality) == city.name if exact else locality.contains(city.name),
            city.name,
        )
        for city in cities
    ]
    unknown_city = F.lit(UNKNOWN_CITY)
    return points_df.withColumn(
        "city", F.coalesce(F.nullif("city", unknown_city), *name_matches, unknown_city)
    )


def assign_city(
    points_df: DataFrame,
    locality_column: str,
    cities: Sequence[City] = CITIES,
    exact: bool = False,
) -> DataFrame:
    """Add ``city`` and ``distance_km`` by coordinates, falling back to the locality name."""
    return resolve_city_by_locality(
        assign_nearest_city(points_df, cities), locality_column, cities, exact
    )


def filter_known_cities(points_df: DataFrame) -> DataFrame:
    """Return the rows that were assigned to a city."""
    return points_df.filter(F.col("city") != UNKNOWN_CITY)
