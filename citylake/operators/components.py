"""Connected components of one graph, or of many at once, such as one graph per day."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.operators.frames import explode_variants
from citylake.sources.paths import stored

_EDGES_PER_FILE = 250_000


def connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path connects them.

    ``nodes_df`` has the ``graph_keys`` columns and ``node``; ``edges_df`` has those and ``other``.
    The label is one of the component's nodes.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks even a long
    path by a constant factor. A fully contracted component has no edges left and drops out of later
    iterations, so intermediate tables shrink with the graph. All steps are joins and aggregations.
    """
    leader_mappings = []
    edges_df = stored(_distinct_edges(edges_df, graph_keys))
    while num_files := math.ceil(edges_df.count() / _EDGES_PER_FILE):
        # Change the salt every two iterations: a star contracts in two under the same hash, and
        # rehashing then breaks up paths that are sorted by hash.
        leaders_df = stored(
            _min_hash_neighbours(
                edges_df, graph_keys, salt=len(leader_mappings) // 2
            ).coalesce(num_files)
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "node", leaders_df, graph_keys),
            "other",
            leaders_df,
            graph_keys,
        )
        edges_df = stored(
            _distinct_edges(contracted_df, graph_keys).coalesce(num_files)
        )
        leader_mappings.append(leaders_df)

    labelled_df = nodes_df.withColumn("component", F.col("node"))
    if not leader_mappings:
        return labelled_df
    roots_df = leader_mappings[0].withColumnRenamed("leader", "root")
    for leaders_df in leader_mappings[1:]:
        roots_df = _relabel_nodes(roots_df, "root", leaders_df, graph_keys)
    return _relabel_nodes(
        labelled_df,
        "component",
        roots_df.withColumnRenamed("root", "leader"),
        graph_keys,
    )


def _distinct_edges(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return (
        edges_df.filter(F.col("node") != F.col("other"))
        .select(*graph_keys, *endpoints)
        .distinct()
    )


def _min_hash_neighbours(
    edges_df: DataFrame, graph_keys: Sequence[str], salt: int
) -> DataFrame:
    """Map each edge endpoint to the lowest-hash ``leader`` among itself and its neighbours."""
    endpoints = F.col("node"), F.col("other")
    candidates = explode_variants(
        [{"node": node, "leader": leader} for node in endpoints for leader in endpoints]
    )
    min_hash_leader = F.min_by("leader", F.xxhash64("leader", F.lit(salt)))
    return (
        edges_df.select(*graph_keys, candidates)
        .groupBy(*graph_keys, "node")
        .agg(min_hash_leader.alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, leaders_df: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    return (
        df.join(
            leaders_df.withColumnRenamed("node", column), [*graph_keys, column], "left"
        )
        .withColumn(column, F.coalesce("leader", column))
        .select(*df.columns)
    )
