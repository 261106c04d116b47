"""Flatten bike-share network API responses into station snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.domain import COUNTRY

UNKNOWN_TOWN = "inconnue"


def select_networks(networks: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Return the ``network_id``, name (``reseau``) and town (``ville``) of a country's networks."""
    return networks.filter(F.upper("location.country") == country).select(
        F.col("id").alias("network_id"),
        F.col("name").alias("reseau"),
        F.coalesce("location.city", F.lit(UNKNOWN_TOWN)).alias("ville"),
    )


def flatten_stations(networks: DataFrame, payloads: DataFrame) -> DataFrame:
    """Explode the selected networks' API responses into one unvalidated row per station.

    A failed request has no stations, so it produces no rows and does not affect other requests.
    """
    return (
        payloads.join(networks, "network_id")
        .select("*", F.posexplode("network.stations").alias("station_no", "station"))
        .select(
            "request_id",
            "station_no",
            F.col("station.id").alias("station_id"),
            F.col("station.name").alias("station_name"),
            "station.latitude",
            "station.longitude",
            F.col("station.free_bikes").alias("bikes_available"),
            F.col("station.empty_slots").alias("free_slots"),
            "reseau",
            "ville",
            "timestamp",
        )
    )
