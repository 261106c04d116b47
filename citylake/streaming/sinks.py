"""Helpers for starting streams and merging micro-batches into tables exactly once."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citylake.functions.times import DAY, HOUR
from citylake.plans.lake import Lake
from citylake.sources.paths import LakePath, staged
from citylake.sources.table import Partition, Table

POLL_INTERVAL = "60 seconds"


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    continuous: bool,
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in the lake.

    If ``continuous``, poll for new files every minute. Otherwise, process the backlog and stop.
    """
    trigger = (
        {"processingTime": POLL_INTERVAL} if continuous else {"availableNow": True}
    )
    return (
        stream_df.writeStream.trigger(**trigger)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
        .start()
    )


def start_bronze_load_stream(
    lake: Lake, name: str, files_df: DataFrame, load_bronze: Callable, continuous: bool
) -> StreamingQuery:
    """Start a stream that passes the names and versions of new Bronze files to ``load_bronze``."""
    names_df = files_df.select("name", "version")
    return start(
        lake,
        name,
        names_df,
        lambda batch_df, _: load_bronze(lake, batch_df),
        continuous,
    )


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
    get_extra_partitions: Callable[
        [DataFrame], Iterable[Partition]
    ] = lambda updates_df: (),
) -> set[Partition]:
    """Merge ``batch_df`` into the table with ``combine`` and return the affected partitions.

    ``combine`` must be associative and commutative, so that splitting and pre-aggregating its input
    does not change the result. State can then live in the table rather than in memory, with no
    watermark to drop late rows. Only the batch's partitions and those returned by
    ``get_extra_partitions`` are rewritten.

    Replayed batches are detected by batch ID. Batch 0 means a new checkpoint, which reprocesses
    every file, so it overwrites the table.
    """
    with staged(combine(batch_df)) as updates_df:
        sizes = table.partition_sizes(updates_df)
        partitions = set(sizes)
        if batch_id == 0:
            table.overwrite(updates_df, sizes)
        elif partitions:
            table.finish_interrupted_update()
            partitions.update(get_extra_partitions(updates_df))
            if not table.has_applied(f"batch-{batch_id}"):
                merged_df = combine(
                    table.read_partitions(partitions).unionByName(updates_df)
                )
                table.replace_partitions(partitions, merged_df, f"batch-{batch_id}")
    return partitions


def live_table(
    lake: Lake, name: str, schema: str, time_col: str, sort_by: list[str]
) -> Table:
    """Return a sink table partitioned by the UTC period of ``time_col``, e.g. ``2025-01-16T06``."""
    day_sql = f"date_from_unix_date(int(floor(unix_seconds({time_col}) / {DAY})))"
    hour_sql = f"pmod(unix_seconds({time_col}), {DAY}) DIV {lake.live_hours * HOUR} * {lake.live_hours}"
    derived_cols = {"period": f"concat({day_sql}, 'T', lpad({hour_sql}, 2, '0'))"}
    layout = {"partition_by": ["period"], "derived": derived_cols, "sort_by": sort_by}
    return lake.table(f"live/{name}", schema, **layout)


def get_partitions_since(table: Table, df: DataFrame) -> list[Partition]:
    """List the existing ``live_table`` partitions at or after the earliest period in ``df``."""
    earliest_period = min(table.partition_sizes(df))
    folders = LakePath(table.spark, table.path).children()
    return [
        period
        for name in folders
        if (period := (name.removeprefix("period="),)) >= earliest_period
    ]
