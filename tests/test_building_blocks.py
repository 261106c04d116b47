"""Tests for the generic operators, checked against brute-force reference results."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylake.domain import City
from citylake.operators.asof import asof_join
from citylake.operators.cities import assign_city, assign_nearest_city
from citylake.operators.components import connected_components
from citylake.operators.dedup import drop_duplicate_readings
from citylake.operators.frames import union_tables
from citylake.operators.ranking import add_global_rank
from tests.helpers import PARIS, create_df, collect_ordered, haversine_km, utc, values

POINTS_SCHEMA = "day int, id string, latitude double, longitude double"


def random_points(seed: int, count: int) -> list[tuple]:
    """Generate random points near Paris, the North Pole and the antimeridian.

    About a third of the points are tightly clustered or have identical coordinates.
    """
    rng = random.Random(seed)

    def random_position():
        scenario = rng.randrange(6)
        if scenario == 0:
            return rng.uniform(89.98, 90), rng.uniform(-180, 180)
        if scenario == 1:
            return (
                rng.uniform(-0.02, 0.02),
                (rng.uniform(-0.02, 0.02) + 360) % 360 - 180,
            )
        max_offset = {2: 0, 3: 0.0002}.get(scenario, 0.04)
        return tuple(coord + rng.uniform(-max_offset, max_offset) for coord in PARIS)

    return [
        (rng.choice([1, 1, 2, None]), f"{seed}-{n}", *random_position())
        for n in range(count)
    ]


def brute_force_radius_join(probes, targets, radius_km):
    return [
        (probe[1], distance_km, target[1])
        for probe in probes
        for target in targets
        if probe[0] is not None and probe[0] == target[0]
        if (distance_km := haversine_km(probe[2:], target[2:])) <= radius_km
    ]


def test_connected_components_handles_long_chains_and_separate_graphs(spark):
    chain = random.Random(5).sample(range(150), 150)
    components = {
        1: [chain[:120], chain[120:149], chain[149:]],
        2: [chain[:5], chain[5:]],
    }
    nodes_df = create_df(
        spark,
        "day int, node int",
        [(day, node) for day in components for node in chain],
    )
    edges = [
        (day, *edge)
        for day in components
        for c in components[day]
        for edge in zip(c, c[1:])
    ]
    edges_df = create_df(
        spark,
        "day int, node int, other int",
        [*edges, edges[0], (1, 3, 3), (1, 3, None)],
    )
    actual_df = (
        connected_components(nodes_df, edges_df, ["day"])
        .groupBy("day", "component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert values(actual_df, "day", "nodes") == sorted(
        (d, sorted(c)) for d in components for c in components[d]
    )


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).withColumn(
        "score", F.greatest(F.col("id") * 7 % 90, F.lit(30))
    )
    ranked_df = add_global_rank(df, [F.desc("score"), "id"])
    assert ranked_df.rdd.getNumPartitions() > 1
    expected_order = sorted(range(5000), key=lambda n: (-max(n * 7 % 90, 30), n))
    assert collect_ordered(ranked_df, "rank_no", "id") == list(
        enumerate(expected_order, 1)
    )


@pytest.mark.parametrize("max_age_hours", [6, 30])
def test_asof_join_matches_brute_force(spark, max_age_hours):
    rng = random.Random(6)
    max_age = timedelta(hours=max_age_hours)

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        return utc("1969-12-25") + timedelta(minutes=30 * rng.randrange(600)) + jitter

    states = sorted({(rng.choice("ab"), random_timestamp()) for _ in range(70)})
    events = [(n, rng.choice("abc"), random_timestamp()) for n in range(1500)]
    expected = [
        (
            n,
            max(
                (t for k, t in states if k == key and t <= time <= t + max_age),
                default=None,
            ),
        )
        for n, key, time in events
    ]
    joined_df = asof_join(
        create_df(spark, "n int, key string, timestamp timestamp", events),
        create_df(spark, "key string, seen timestamp", states),
        ["key"],
        "seen",
        max_age_hours * 3600,
    )
    assert values(joined_df, "n", "seen") == expected


def test_assign_city_uses_coordinates_then_falls_back_to_name(spark):
    cases = [
        (49.1256, 2.3522, None, "paris"),
        (49.1276, 2.3522, None, "unknown"),
        (*PARIS, "Lyon", "paris"),
        (None, None, "Lyon 3e", "lyon"),
        (math.nan, 2.3522, "LILLE, route de Paris", "paris"),
        (48.8566, math.inf, "Nice", "unknown"),
    ]
    points_df = create_df(
        spark, "latitude double, longitude double, place string, expected string", cases
    )
    assert collect_ordered(assign_city(points_df, "place"), "city") == [
        case[-1] for case in cases
    ]
    assert (
        collect_ordered(assign_city(points_df, "place", exact=True), "city")[3]
        == "unknown"
    )
    distances = collect_ordered(assign_nearest_city(points_df), "distance_km")
    assert distances == [pytest.approx(29.911, abs=1e-3), None, 0, None, None, None]


def test_nearest_city_breaks_ties_by_list_order(spark):
    point_df = create_df(spark, "latitude double, longitude double", [(0.0, 0.0)])
    cities = [City("zenith", 0.0, 0.1), City("abbey", 0.0, -0.1)]
    assert collect_ordered(assign_nearest_city(point_df, cities), "city") == ["zenith"]


def test_deduplicates_per_file_or_globally(spark):
    duplicates = [("b", 0, None), ("a", 2, None), ("a", 1, None)]
    df = create_df(
        spark, "source_file string, row_no int, id string", duplicates
    ).repartition(3)
    assert values(drop_duplicate_readings(df, ["id"], ["row_no"])) == [
        ("a", 1, None),
        ("b", 0, None),
    ]
    assert values(drop_duplicate_readings(df, ["id"], ["row_no"], "global")) == [
        ("a", 1, None)
    ]
    with pytest.raises(ValueError, match="scope"):
        drop_duplicate_readings(df, ["id"], ["row_no"], "day")


def test_union_matches_columns_by_name(spark):
    dfs = create_df(spark, "a int, b int", [(1, 2)]), create_df(
        spark, "c int, a int", [(3, 4)]
    )
    assert values(union_tables(*dfs)) == [(1, 2, None), (4, None, 3)]
