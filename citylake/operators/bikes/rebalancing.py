"""Match nearly empty stations with nearly full stations in the same network."""

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citylake.functions.times import HOUR, floor_time, utc_date
from citylake.operators.bikes.clean import EMPTY, FULL, NORMAL
from citylake.operators.bikes.series import get_latest_readings
from citylake.operators.frames import union_tables, filter_not_null
from citylake.operators.spatial import nearest_within, pair_bounds, pairs_within
from citylake.runtime import materialize

TRIPS_PER_TASK = 1_000_000

_NIGHT_KEYS = ["date", "reseau"]
_TRANSFER_SCHEMA = pa.schema(
    {
        "date": pa.date32(),
        **dict.fromkeys(["reseau", "from_station_id", "to_station_id"], pa.string()),
        "bikes": pa.int64(),
        "distance_m": pa.int32(),
    }
)


def find_nearest_donors(fill_rates: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Match each station nearly empty at hour end to its network's nearest nearly full station."""
    join_keys = "hour_start", "reseau"
    critical_df = materialize(
        get_latest_readings(fill_rates, "hour_start", floor_time("timestamp", HOUR))
        .where(F.col("state") != NORMAL)
        .select(
            *join_keys,
            "station_id",
            "latitude",
            "longitude",
            "bikes_available",
            "state",
        )
    )
    matched_df = nearest_within(
        _filter_by_state(critical_df, EMPTY),
        _filter_by_state(critical_df, FULL),
        join_keys,
        max_km,
    )
    return matched_df.select(
        "station_id",
        *join_keys,
        F.col("nearest.station_id").alias("donor_id"),
        "nearest.distance_km",
        F.col("nearest.bikes_available").alias("donor_bikes"),
    )


def plan_nightly_transfers(
    fill_rates: DataFrame,
    max_distance_m: int = 2000,
    trips_per_task: int = TRIPS_PER_TASK,
) -> DataFrame:
    """Plan nightly transfers that bring nearly empty and nearly full stations towards half full.

    Candidate trips are allocated greedily, shortest first. Each moves the smaller of the donor's
    remaining surplus and the receiver's remaining deficit.

    Co-located stations have identical distances, so they are allocated in station ID order.
    Trips are therefore generated between locations (``spot``), each with a queue of stations.

    Every transfer exhausts its donor or its receiver, so allocating the shorter trips and then
    restarting with the remaining stations gives the same plan. To limit skew, a network with more
    than ``trips_per_task`` candidate trips in a night is first planned with a smaller radius, which
    resolves most of its stations before longer trips are generated. Other networks and nights skip
    these extra passes.
    """
    return _plan_transfers(
        materialize(_closing_stock(fill_rates)), max_distance_m, trips_per_task
    )


def _plan_transfers(stock: DataFrame, radius_m: int, trips_per_task: int) -> DataFrame:
    bounds = pair_bounds(
        _distinct_locations(stock, FULL),
        _distinct_locations(stock, EMPTY),
        _NIGHT_KEYS,
        (radius_m + 1) / 1000,
    )
    skewed_keys = materialize(bounds.where(F.col("pairs") > trips_per_task))
    if radius_m == 0 or skewed_keys.isEmpty():
        return _allocate_transfers(stock, radius_m)
    skewed_stock = materialize(stock.join(skewed_keys, _NIGHT_KEYS, "left_semi"))
    short_transfers = materialize(
        _plan_transfers(skewed_stock, radius_m // 4, trips_per_task)
    )
    return short_transfers.union(
        _allocate_transfers(
            materialize(_remaining_stock(stock, short_transfers)), radius_m
        )
    )


def _filter_by_state(stations: DataFrame, state: str) -> DataFrame:
    return stations.where(F.col("state") == state).drop("state")


def _closing_stock(fill_rates: DataFrame) -> DataFrame:
    """Return stations nearly full or empty at day end, with the surplus or deficit as ``bikes``."""
    surplus = F.col("bikes_available") - F.expr("total_docks DIV 2")
    imbalance = F.when(F.col("state") == FULL, surplus).when(
        F.col("state") == EMPTY, -surplus
    )
    return (
        filter_not_null(
            get_latest_readings(fill_rates, "date", utc_date("timestamp")), "reseau"
        )
        .select(
            *_NIGHT_KEYS,
            "station_id",
            "latitude",
            "longitude",
            "state",
            imbalance.alias("bikes"),
        )
        .where(F.col("bikes") > 0)
        .withColumn("spot", F.concat_ws(",", "state", "latitude", "longitude"))
    )


def _distinct_locations(stock: DataFrame, state: str) -> DataFrame:
    return (
        _filter_by_state(stock, state)
        .select(*_NIGHT_KEYS, "spot", "latitude", "longitude")
        .distinct()
    )


def _candidate_trips(stock: DataFrame, radius_m: int) -> DataFrame:
    donors = _distinct_locations(stock, FULL)
    receivers = _distinct_locations(stock, EMPTY)
    trips = pairs_within(donors, receivers, _NIGHT_KEYS, (radius_m + 1) / 1000).select(
        *_NIGHT_KEYS,
        F.round(F.col("distance_km") * 1000).cast("int").alias("distance_m"),
        "spot",
        F.col("target.spot").alias("to_spot"),
    )
    return trips.where(F.col("distance_m") <= radius_m)


def _allocate_transfers(stock: DataFrame, radius_m: int) -> DataFrame:
    """Allocate transfers in one pass over each night's stations, then its trips by distance."""
    stations = stock.select(*_NIGHT_KEYS, "spot", "station_id", "bikes")
    return (
        union_tables(_candidate_trips(stock, radius_m), stations)
        .repartition(*_NIGHT_KEYS)
        .sortWithinPartitions(*_NIGHT_KEYS, "distance_m", "station_id")
        .mapInArrow(_allocate_nightly_batches, from_arrow_schema(_TRANSFER_SCHEMA))
    )


def _allocate_nightly_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for night_key, night_rows in groupby(rows, itemgetter(0, 1)):
        queues, transfers = defaultdict(deque), []
        for distance_m, distance_rows in groupby(night_rows, itemgetter(2)):
            if distance_m is None:
                for *_, location, _, station_id, bikes in distance_rows:
                    queues[location].append([station_id, bikes])
            else:
                allocated = _allocate_tied_trips(
                    queues, map(itemgetter(3, 4), distance_rows)
                )
                transfers += [
                    (*night_key, *transfer, distance_m) for transfer in allocated
                ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(transfers, pa.struct(_TRANSFER_SCHEMA))
        )


def _allocate_tied_trips(
    queues: dict, trips: Iterable[tuple[str, str]]
) -> Iterator[tuple]:
    """Allocate equal-distance trips by donor ID, then receiver ID, updating ``queues`` in place."""
    receiver_queues = defaultdict(list)
    for location, to_location in trips:
        if queues[location] and queues[to_location]:
            receiver_queues[location].append(queues[to_location])
    donor_heap = sorted(
        (queues[location][0][0], location) for location in receiver_queues
    )
    while donor_heap:
        donor_id, location = heapq.heappop(donor_heap)
        donors = queues[location]
        if receivers := min(
            filter(None, receiver_queues[location]), key=itemgetter(0), default=None
        ):
            bike_count = min(donors[0][1], receivers[0][1])
            yield donor_id, receivers[0][0], bike_count
            for queue in donors, receivers:
                queue[0][1] -= bike_count
                if queue[0][1] == 0:
                    queue.popleft()
            if donors:
                heapq.heappush(donor_heap, (donors[0][0], location))


def _remaining_stock(stock: DataFrame, transfers: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("from_station_id", "to_station_id")).alias(
        "station_id"
    )
    transfer_totals = (
        transfers.select("date", endpoints, "bikes")
        .groupBy("date", "station_id")
        .agg(F.sum("bikes").alias("moved"))
    )
    return (
        stock.join(transfer_totals, ["date", "station_id"], "left")
        .withColumn("bikes", F.col("bikes") - F.coalesce("moved", F.lit(0)))
        .where(F.col("bikes") > 0)
        .select(stock.columns)
    )
