"""Distributed directory listing on executors, so that no single node holds every path."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.runtime import get_shuffle_partitions
from citylake.sources.files import FileStore

# Directories are entries with null ``bytes``.
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "landed_ns": pa.int64()}
)
_HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_\z"


def list_files(spark: SparkSession, uri: str, levels: int = 1) -> DataFrame:
    """List the relative ``path``, ``bytes`` and ``landed_ns`` of non-hidden files under ``uri``.

    A single task lists the root. Directories in the next ``levels`` levels are listed in parallel.
    """
    null_columns = [
        F.lit(None).cast("long").alias(name) for name in _ENTRY_SCHEMA.names[1:]
    ]
    entries = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), *null_columns
    )
    for level in range(levels + 1):
        partitioned = (
            entries.repartition(get_shuffle_partitions(spark), "path")
            if level
            else entries
        )
        expand_level = partial(_expand_folders, uri, level == levels)
        entries = partitioned.mapInArrow(
            expand_level, "path string, bytes long, landed_ns long"
        )
        entries = entries.filter(~F.col("path").rlike(_HIDDEN_PATH_PATTERN))
    return entries.filter(F.isnotnull("bytes"))


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)
    for batch in batches:
        yield batch.filter(pc.is_valid(batch["bytes"])).cast(_ENTRY_SCHEMA)
        for folder in batch["path"].filter(pc.is_null(batch["bytes"])).to_pylist():
            entries = store.entries(folder, recursive)
            sizes = [
                entry.size if entry.is_file else None for entry in entries.values()
            ]
            mtimes = [entry.mtime_ns or 0 for entry in entries.values()]
            yield pa.record_batch([list(entries), sizes, mtimes], _ENTRY_SCHEMA)
