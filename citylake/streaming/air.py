"""Streaming jobs that process complete air-quality documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylake.operators.air.clean import clean_air
from citylake.operators.frames import filter_not_null
from citylake.plans import air
from citylake.plans.lake import Lake
from citylake.sources.table import NoDataError, Table
from citylake.streaming.sinks import (
    merge_batch,
    live_table,
    start,
    start_bronze_load_stream,
)

_BATCHES_PER_COMPACTION = 60


def stream_silver(
    lake: Lake, documents: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Clean each new document and load it into the Silver air table.

    Late or replayed documents do not revert corrections stored in Bronze for the same day.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        air.load_documents(lake, batch_df)
        air.reapply_corrections(lake, batch_df)

    return start(lake, "air_silver", documents, write_batch, continuous)


def stream_files(
    lake: Lake, continuous: bool = False, files_per_batch: int | None = None
) -> StreamingQuery:
    """Clean new Bronze files and load them into Silver, skipping invalid files."""
    files_df = lake.bronze_air.stream(files_per_batch)
    return start_bronze_load_stream(
        lake, "air_files", files_df, air.load_bronze, continuous
    )


def stream_daily(
    lake: Lake, documents: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Incrementally update the Gold air table, including the current day and all late readings.

    Exact totals are stored per streamed file. Each batch recomputes the affected city-days from
    those totals and from Silver, so the means still include readings loaded by other jobs. The
    stream therefore refuses to start if Gold cannot be recomputed from these two sources.
    """
    if not air.can_recompute_gold(lake):
        raise NoDataError(
            "Gold air holds days whose readings are not in Silver. Load those first."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        air.aggregate_streamed_documents(
            lake, batch_df, compact=(batch_id + 1) % _BATCHES_PER_COMPACTION == 0
        )

    return start(lake, "air_daily", documents, write_batch, continuous)


def stream_distinct_readings(
    lake: Lake, documents: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Deduplicate readings, keeping the earliest snapshot's record regardless of arrival order."""
    table = _readings_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = filter_not_null(clean_air(batch_df, lake.air_rules), "sensor_id")
        merge_batch(
            table,
            readings.withColumn("copies", F.lit(1)),
            _deduplicate_with_counts,
            batch_id,
        )

    return start(lake, "air_readings", documents, write_batch, continuous)


def distinct_readings(lake: Lake) -> DataFrame:
    """Read the output of ``stream_distinct_readings``: each reading and its source file count."""
    return _readings_table(lake).read()


def _readings_table(lake: Lake) -> Table:
    schema = """
        sensor_id string, pollutant string, timestamp timestamp, value double, unit string,
        city string, source_file string, copies bigint"""
    return live_table(
        lake, "air_readings", schema, "timestamp", ["sensor_id", "timestamp"]
    )


def _deduplicate_with_counts(readings: DataFrame) -> DataFrame:
    keys = "sensor_id", "pollutant", "timestamp"
    earliest_record = F.min_by(
        F.struct("value", "unit", "city", "source_file"), "source_file"
    )
    return (
        readings.groupBy(*keys)
        .agg(earliest_record.alias("first"), F.sum("copies").alias("copies"))
        .select(*keys, "first.*", "copies")
    )
