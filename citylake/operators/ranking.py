"""Global row numbering without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.runtime import materialize


def add_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    range_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Sort ``df`` and prepend a consecutive, 1-based row number as ``rank_no``.

    The sort is distributed. Each partition numbers its own rows and is offset by the row counts of
    the preceding partitions; only one summary row per partition is collected. The sorted rows are
    checkpointed first, because recomputing the sort could change the partition boundaries.

    Spark picks range boundaries by sampling keys to the driver. If the sort keys can be long, pass
    shorter ``range_keys``, whose ordering must be consistent with ``order_by``.
    """
    if range_keys:
        sorted_df = df.repartitionByRange(*range_keys).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_rank = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    rank = F.col("_place") + F.get(F.lit(offsets), "_slice")
    return indexed_df.select(rank.alias("rank_no"), *df.columns)
