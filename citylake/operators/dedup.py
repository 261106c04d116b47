"""Deterministic row deduplication."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.runtime import sorting_tasks

DedupScope = Literal["file", "global"]


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Spark applies a ``row_number() = 1`` filter both before and after the shuffle, so each task
    shuffles at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def keep_first_bucketed(
    rows: DataFrame, lot: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``keep_first``, optimised for keys with few duplicates.

    ``lot`` is the bucket expression and must be functionally dependent on ``keys``.

    Deduplicating before the shuffle makes each task sort and spill its whole input. This variant
    sorts only after the shuffle. A bucket's rows are co-located and compress well if similar.
    """
    return keep_first(in_lots(rows, lot), ["_lot", *keys], order_by).drop("_lot")


def in_lots(rows: DataFrame, lot: Column) -> DataFrame:
    """Add the bucket expression ``lot`` as column ``_lot`` and repartition by it.

    Windows within a bucket need no further shuffle. The partition count scales with the input size,
    so each task sorts in memory and holds only a few buckets at a time.
    """
    bucketed_df = rows.withColumn("_lot", lot)
    num_partitions = sorting_tasks(rows)
    return (
        bucketed_df.repartition(num_partitions, "_lot")
        if num_partitions
        else bucketed_df.repartition("_lot")
    )


def drop_duplicate_readings(
    readings_df: DataFrame,
    keys: Sequence[str],
    position_columns: Sequence[str],
    scope: DedupScope = "file",
    lot: Column | None = None,
) -> DataFrame:
    """Deduplicate readings on ``keys``, keeping the first by file name and ``position_columns``.

    Scope ``"file"`` deduplicates within each file; ``"global"`` deduplicates across all files.
    File scope repartitions by the bucket expression ``lot``, or by file where it is absent or null.
    """
    if scope not in ("file", "global"):
        raise ValueError(f"scope must be 'file' or 'global', not {scope!r}")
    if scope == "global":
        return keep_first(readings_df, keys, ["source_file", *position_columns])
    file_hash = F.hash("source_file")
    lot = file_hash if lot is None else F.coalesce(lot, file_hash)
    return keep_first_bucketed(
        readings_df, lot, [*keys, "source_file"], position_columns
    )
