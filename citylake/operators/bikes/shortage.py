"""Bike shortage detection by grid cell and by spatial cluster of empty stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.numbers import SCALE_THOUSANDTHS, fixed_point_mean
from citylake.functions.times import utc_date
from citylake.operators.bikes.clean import EMPTY, FILL_RATE_COLUMN
from citylake.operators.bikes.series import deduplicate_readings
from citylake.operators.components import connected_components
from citylake.operators.ranking import add_global_rank
from citylake.operators.spatial import cube_of, nearest_within
from citylake.runtime import materialize


def shortage_zones(readings_df: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Rank grid cells (about 1 km by default) by their share of nearly empty readings."""
    cells_df = (
        readings_df.filter((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            F.count_distinct("station_id").alias("nb_stations"),
            F.count("*").alias("readings"),
            F.count_if(F.col("state") == EMPTY).alias("empty_readings"),
            (F.count_if(F.col("state") == EMPTY) / F.count("*")).alias("empty_share"),
            fixed_point_mean(FILL_RATE_COLUMN, SCALE_THOUSANDTHS).alias("taux_moyen"),
        )
        .filter(F.col("empty_readings") > 0)
    )
    return add_global_rank(cells_df, [F.desc("empty_share"), "cell_lat", "cell_lon"])


def shortage_clusters(readings_df: DataFrame, link_km: float = 0.5) -> DataFrame:
    """Cluster each day's empty stations by single linkage, with a threshold of ``link_km``.

    A station's location comes from its last empty reading of the day, and the cluster id is the
    lowest station id. To avoid a pairwise join, stations are binned into grid cubes with a diagonal
    shorter than ``link_km``. Stations in the same cube are always connected, and one nearest
    neighbour is enough to establish an edge to another cube. Connected components are then computed
    on the much smaller graph of cubes.
    """
    stations_df = materialize(
        deduplicate_readings(readings_df)
        .filter(F.col("state") == EMPTY)
        .groupBy(utc_date("timestamp").alias("date"), "station_id")
        .agg(
            *[
                F.max_by(axis, "timestamp").alias(axis)
                for axis in ("latitude", "longitude")
            ]
        )
        .withColumn("node", cube_of(0.99 * link_km / math.sqrt(3)))
    )
    locations_df = stations_df.drop("station_id")
    edges_df = nearest_within(
        locations_df.distinct(),
        locations_df.withColumnRenamed("node", "other"),
        ["date"],
        link_km,
        ["other"],
    )
    members_df = materialize(
        connected_components(
            stations_df.select("date", "station_id", "node"), edges_df, ["date"]
        )
    )
    clusters_df = members_df.groupBy("date", "component").agg(
        F.min("station_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return members_df.join(clusters_df, ["date", "component"]).select(
        "date", "station_id", "cluster_id", "cluster_size"
    )
