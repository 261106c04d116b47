"""Parquet tables that support full overwrites and partition-level updates.

Each table assumes a single writer at a time.
"""

import json
import logging
import math
import re
import secrets
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from citylake import schemas
from citylake.runtime import get_shuffle_partitions, sorting_tasks
from citylake.sources.files import FileStore, uri_path
from citylake.sources.listing import list_files
from citylake.sources.paths import (
    URI_ORIGIN_PATTERN,
    LakePath,
    ScratchFolder,
    find_empty_files,
    staged,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000
ROWS_PER_LOT = 500_000
COMPACT_FILE_BYTES = 128 << 20
EMPTY_FILE_MESSAGE = "The Parquet file has zero bytes."

# Partition values as strings, in partition column order.
Partition = tuple[str, ...]
PartitionSizes = Mapping[Partition, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class NoDataError(RuntimeError):
    """Raised when a required table has no readable rows."""


class EmptyFileError(RuntimeError):
    """Raised when a table has a zero-byte file. Writers never produce one, so data was lost."""


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    ``partition_by`` lists columns from the schema or from ``derived``, which maps partition-only
    columns to their SQL expressions. A corrupt or empty file raises an error unless it is listed in
    ``skipped``, which excludes it from reads. If ``takes_lots`` is set, writes skip the shuffle
    because the input is already partitioned by the bucket key from ``lots``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    skipped: Sequence[str] = ()
    takes_lots: bool = False

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    def exists(self) -> bool:
        return any(self._folder.children())

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, resolving columns by name. A missing table gives an empty DataFrame.

        ``where`` may reference derived columns for partition pruning.
        """
        if not self.exists():
            return self.no_rows()
        if (self._updates / "pending").exists():
            log.warning(
                "An update of %s is unfinished; repeat it if it has stopped.", self.path
            )
        df = self._scan([self.path])
        return (df if where is None else df.filter(where)).select(self.columns)

    def require(self, where: Column | None = None) -> DataFrame:
        """Like ``read``, but raise ``NoDataError`` if the result is empty."""
        df = self.read(where)
        if df.isEmpty():
            raise NoDataError(
                f"There is no data in {self.path}. Run the job that writes it first."
            )
        return df

    def no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def damaged_files(self) -> dict[str, str]:
        """List and read every file on the executors, and map each corrupt file to its error."""
        if not self.exists():
            return {}
        uri = str(self._folder)
        files_df = list_files(self.spark, uri, len(self.partition_by))
        repartitioned_df = files_df.repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        corrupt_df = repartitioned_df.mapInArrow(
            partial(_check_files, uri), "file string, error string"
        )
        return dict(sorted(corrupt_df.collect()))

    def partition_of(self, file: str) -> Partition:
        """Parse the partition values from a file path returned by ``damaged_files``."""
        folders = _decode_path(file).split("/")[-len(self.partition_by) - 1 : -1]
        return tuple(unquote(folder.partition("=")[2]) for folder in folders)

    def without(self, files: Iterable[str]) -> "Table":
        """Return a copy of this table whose reads skip ``files`` (paths from ``damaged_files``)."""
        return replace(self, skipped=tuple(files))

    def overwrite(self, df: DataFrame, sizes: PartitionSizes | None = None) -> None:
        """Overwrite the whole table. Row order is preserved if the table is unpartitioned."""
        self._writer(df, "overwrite", sizes and _files_per_partition(sizes)).parquet(
            self.path
        )
        self._check_layout()

    def append(self, df: DataFrame, sizes: PartitionSizes | None = None) -> None:
        """Append rows without deduplicating against existing data."""
        self._check_layout()
        self._writer(df, "append", sizes and _files_per_partition(sizes)).parquet(
            self.path
        )

    def lots(self, sizes: PartitionSizes, salt: Column) -> Column:
        """Return a bucket key that hashes the partition values, salted for large partitions.

        ``salt`` must be numeric. Rows already shuffled by this key for another operation can be
        written without a second shuffle.
        """
        bucket_counts = {
            partition: math.ceil(size / ROWS_PER_LOT)
            for partition, size in sizes.items()
        }
        return F.hash(*self._partition_values(), *self._split(bucket_counts, salt))

    def load(
        self,
        df: DataFrame,
        keys: Sequence[str],
        retired: DataFrame | None = None,
        in_lots: bool = False,
    ) -> None:
        """Upsert a DataFrame that is expensive to compute. An initial load is written in one pass.

        Set ``in_lots`` if ``df`` is already partitioned by ``lots`` to skip that load's shuffle.
        """
        self.finish_interrupted_update()
        if not self.exists():
            replace(self, takes_lots=in_lots).overwrite(df)
            return
        with staged(df) as staged_df:
            self.upsert(staged_df, keys, retired)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], retired: DataFrame | None = None
    ) -> None:
        """Delete existing rows that match ``df`` or ``retired`` on ``keys``, and insert ``df``.

        Only the partitions that ``df`` and ``retired`` map to are searched. Those with a match are
        rewritten; the rest are appended to. The upsert is idempotent, even after an interrupted
        attempt. ``df`` is evaluated several times.
        """
        self._check_layout()
        self.finish_interrupted_update()
        sizes = self.partition_sizes(df)
        delete_keys_df = df.select(*keys)
        affected_partitions = set(sizes)
        if retired is not None:
            delete_keys_df = delete_keys_df.unionByName(retired.select(*keys))
            affected_partitions.update(self.partition_sizes(retired))
        rewritten = self._replace_outdated(
            affected_partitions, delete_keys_df, df, sizes
        )
        if append_sizes := {
            part: size for part, size in sizes.items() if part not in rewritten
        }:
            self.append(df.filter(~self.lies_in(rewritten)), append_sizes)

    def compact(
        self,
        file_bytes: int = COMPACT_FILE_BYTES,
        only: Iterable[Partition] | None = None,
    ) -> int:
        """Compact small files to about ``file_bytes`` and return the number of partitions rewritten.

        Partitions at or below their target file count are skipped, and ``only`` restricts which
        are scanned. The data is unchanged, even if compaction is interrupted and retried.
        """
        self.finish_interrupted_update()
        target_counts = {
            partition: target_count
            for partition, (file_count, total_bytes) in self.file_counts(only).items()
            if file_count > (target_count := math.ceil(total_bytes / file_bytes))
        }
        if target_counts:
            # Pre-sort in table order so rows from many small files compress well in the shuffle.
            df = self.read_partitions(target_counts)
            sort_keys = [*self._partition_values(), *self.sort_by]
            df = df.sortWithinPartitions(sort_keys) if self.sort_by else df
            self.replace_partitions(target_counts, df, files=target_counts)
        return len(target_counts)

    def file_counts(
        self, only: Iterable[Partition] | None = None
    ) -> dict[Partition, tuple[int, int]]:
        """Return the count and total bytes of non-empty files per partition.

        ``only`` restricts the result to the given partitions.
        """
        folders = [self.path] if only is None else self._existing_folders(only)
        if not (folders and self.exists()):
            return {}
        files_df = self._scan(folders).select(
            F.struct(*self._partition_values()).alias("partition"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        totals_df = (
            files_df.distinct()
            .groupBy("partition")
            .agg(F.count("*"), F.sum("file_size"))
        )
        return {
            tuple(partition): (count, size)
            for partition, count, size in totals_df.collect()
        }

    def partition_sizes(self, df: DataFrame) -> PartitionSizes:
        """Count the rows of ``df`` per table partition."""
        return {tuple(values): size for *values, size in self._tally(df).collect()}

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing the rest of the table.

        Unreadable files raise an error so that an update cannot mistake them for empty ones.
        """
        folders = self._existing_folders(partitions)
        return self._scan(folders).select(self.columns) if folders else self.no_rows()

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        return self.read_partitions(self.partition_sizes(df) if self.exists() else ())

    def lies_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return self.may_lie_in(partitions, self.columns)

    def may_lie_in(
        self, partitions: Iterable[Partition], available_columns: Collection[str]
    ) -> Column:
        """Like ``lies_in``, but check only partition values derivable from ``available_columns``."""
        missing_columns = set(self.columns) - set(available_columns)
        levels = [
            level
            for level, name in enumerate(self.partition_by)
            if missing_columns.isdisjoint(
                re.findall(r"\w+", self.derived.get(name, name))
            )
        ]
        values = self._partition_values()
        partition_keys = {
            "/".join(partition[level] for level in levels) for partition in partitions
        }
        return F.concat_ws("/", *[values[level] for level in levels]).isin(
            sorted(partition_keys)
        )

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        df: DataFrame,
        update_id: str | None = None,
        files: PartitionSizes | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may itself be derived from this table.

        Spark replaces partitions one at a time, so a failure partway through could lose data. The
        new rows are therefore staged first, letting ``finish_interrupted_update`` retry the commit.
        Once committed, ``has_applied(update_id)`` is true until the next update.
        ``files`` sets the maximum file count for the partitions it lists.
        """
        self._check_layout()
        staging_dir = ScratchFolder(self.spark, str(self._updates))
        df.select(self.columns).write.parquet(f"{staging_dir}/rows")
        manifest = {
            "id": update_id or uuid.uuid4().hex,
            "rows": f"{staging_dir}/rows",
            "partitions": sorted(partitions),
            "files": sorted((files or {}).items()),
        }
        (self._updates / "pending").create(json.dumps(manifest))
        self._publish(manifest)
        staging_dir.remove()

    def finish_interrupted_update(self) -> None:
        """Commit any ``replace_partitions`` update that was interrupted after staging its rows."""
        pending_path = self._updates / "pending"
        if pending_path.exists():
            self._check_layout()
            self._publish(json.loads(pending_path.read_text()))

    def has_applied(self, update_id: str) -> bool:
        applied_path = self._updates / "applied"
        return (
            applied_path.exists()
            and json.loads(applied_path.read_text())["id"] == update_id
        )

    def _check_layout(self) -> None:
        """Record the derived partition expressions, or raise if they differ from those on record.

        With different expressions, an upsert would search the wrong partitions and add duplicates.
        """
        if not self.derived:
            return
        layout_path = self._folder / "_layout.json"
        layout = json.dumps(dict(self.derived))
        if not layout_path.exists():
            layout_path.create(layout)
        elif (stored_layout := layout_path.read_text()) != layout:
            raise ValueError(
                f"{self.path} is partitioned by {stored_layout}, not by {layout}."
            )

    def _replace_outdated(
        self,
        partitions: set[Partition],
        delete_keys_df: DataFrame,
        df: DataFrame,
        sizes: PartitionSizes,
    ) -> set[Partition]:
        """Rewrite and return the ``partitions`` that contain a key from ``delete_keys_df``."""
        if not self.exists():
            return set()
        existing_df = self.read_partitions(partitions)
        # Staging the keys gives Spark size statistics. It can then broadcast a small key set, or
        # otherwise split a skewed key, which it cannot do when joining against an aggregation.
        with staged(delete_keys_df.distinct()) as keys_df:
            key_counts_df = self._tally(existing_df, *keys_df.columns)
            flagged_df = key_counts_df.join(
                keys_df.withColumn("_gone", F.lit(True)), keys_df.columns, "left"
            )
            retained_count = F.sum(F.when(F.isnull("_gone"), F.col("_rows")))
            counts = (
                flagged_df.groupBy(self._levels)
                .agg(F.count("_gone"), retained_count)
                .collect()
            )
            retained_sizes = {
                tuple(values): retained
                for *values, matched, retained in counts
                if matched
            }
            if not (stale_partitions := set(retained_sizes)):
                return stale_partitions
            is_stale = self.lies_in(stale_partitions)
            retained_df = existing_df.filter(is_stale).join(
                keys_df, keys_df.columns, "left_anti"
            )
            incoming_df = (
                df.filter(is_stale) if sizes.keys() - stale_partitions else df
            ).select(self.columns)
            if stale_partitions <= sizes.keys() and not any(retained_sizes.values()):
                # No staging needed: after a failure, a retry rewrites these partitions in full.
                self._swap(stale_partitions, incoming_df)
            else:
                self.replace_partitions(
                    stale_partitions, retained_df.unionByName(incoming_df)
                )
        return stale_partitions

    def _tally(self, df: DataFrame, *keys: str) -> DataFrame:
        """Count rows as ``_rows``, grouped by partition (the ``_levels`` columns) and ``keys``."""
        partition_cols = [
            value.alias(name)
            for value, name in zip(self._partition_values(), self._levels)
        ]
        partition_sql = " ".join(
            self.derived.get(name, name) for name in self.partition_by
        )
        if set(re.findall(r"\w+", partition_sql)) & set(self.columns) != {
            "source_file"
        }:
            return df.groupBy(*partition_cols, *keys).agg(F.count("*").alias("_rows"))
        # Pre-aggregate by file to avoid parsing the file name for every row.
        per_file_df = df.groupBy(sorted({"source_file", *keys})).agg(
            F.count("*").alias("_rows")
        )
        return per_file_df.groupBy(*partition_cols, *keys).agg(
            F.sum("_rows").alias("_rows")
        )

    @property
    def _levels(self) -> list[str]:
        return [f"_in_{name}" for name in self.partition_by]

    def _publish(self, manifest: Mapping) -> None:
        df = self._reader().parquet(manifest["rows"])
        files = {tuple(partition): count for partition, count in manifest["files"]}
        self._swap(set(map(tuple, manifest["partitions"])), df, files)
        (self._updates / "pending").replace(self._updates / "applied")

    def _swap(
        self,
        partitions: set[Partition],
        df: DataFrame,
        files: PartitionSizes | None = None,
    ) -> None:
        files = files or _files_per_partition(self.partition_sizes(df))
        writer = self._writer(df, "overwrite", files)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for partition in partitions - set(files):
            if (folder := self._folder / self._subfolder(partition)).exists():
                self.no_rows().drop(*self.partition_by).write.parquet(
                    str(folder), "overwrite"
                )

    @property
    def _folder(self) -> LakePath:
        return LakePath(self.spark, self.path)

    @property
    def _updates(self) -> LakePath:
        return LakePath(self.spark, f"{self.path}/_updates")

    def _subfolder(self, partition: Partition) -> str:
        values = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", v)
            for v in partition
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _partition_values(self) -> list[Column]:
        values = [F.expr(self.derived.get(name, name)) for name in self.partition_by]
        return [
            F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)) for value in values
        ]

    def _existing_folders(self, partitions: Iterable[Partition]) -> list[str]:
        root = self._folder
        paths = (root / self._subfolder(partition) for partition in partitions)
        return [str(path) for path in paths if path.exists()]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        df = self._reader().option("basePath", self.path).parquet(*folders)
        skipped = {_decode_path(file) for file in self.skipped}
        if empty_files := [
            file for file in find_empty_files(df) if _decode_path(file) not in skipped
        ]:
            raise EmptyFileError(
                f"These files of {self.path} have zero bytes: {', '.join(empty_files)}"
            )
        if not skipped:
            return df
        encoded_path = F.regexp_replace("_metadata.file_path", URI_ORIGIN_PATTERN, "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return df.filter(~path.isin(sorted(skipped)))

    def _laid_out(self, df: DataFrame, files: PartitionSizes | None) -> DataFrame:
        """Repartition and sort so that small partitions get one file and large ones many tasks.

        File counts in ``files`` also let a small input write many partitions in parallel.
        """
        derived_cols = [F.expr(sql).alias(name) for name, sql in self.derived.items()]
        df = df.select(*self.columns, *derived_cols)
        sort_keys = [*self.partition_by, *self.sort_by]
        if not self.partition_by:
            return df
        if self.takes_lots:
            return df.sortWithinPartitions(sort_keys)
        if not files:
            return df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                sort_keys
            )
        salt_cols = self._split(files, F.xxhash64(*(self.sort_by or self.columns)))
        num_tasks = min(len(files), get_shuffle_partitions(self.spark)) + sum(
            n for n in files.values() if n > 1
        )
        num_tasks = max(num_tasks, sorting_tasks(df) or 0)
        return df.repartition(
            num_tasks, *self.partition_by, *salt_cols
        ).sortWithinPartitions(sort_keys)

    def _split(self, bucket_counts: PartitionSizes, salt: Column) -> list[Column]:
        """Return ``salt`` modulo each partition's bucket count, or no column if none exceeds one."""
        salted_counts = {
            "/".join(partition): count
            for partition, count in bucket_counts.items()
            if count > 1
        }
        if not salted_counts:
            return []
        count_map = F.map_from_arrays(
            F.lit(list(salted_counts)), F.lit(list(salted_counts.values()))
        )
        num_buckets = F.try_element_at(
            count_map, F.concat_ws("/", *self._partition_values())
        )
        return [F.pmod(salt, num_buckets)]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema)

    def _writer(
        self, df: DataFrame, mode: str, files: PartitionSizes | None
    ) -> DataFrameWriter:
        return (
            self._laid_out(df, files)
            .write.mode(mode)
            .partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "static")
            # Use a unique attempt ID to avoid committing files left by an interrupted write.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(30))
        )


def _files_per_partition(sizes: PartitionSizes) -> PartitionSizes:
    return {
        partition: math.ceil(size / ROWS_PER_FILE) for partition, size in sizes.items()
    }


def _decode_path(file: str) -> str:
    return unquote(uri_path(file))


def _check_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, (scheme, host, *_) = FileStore(uri), urlsplit(uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        if error := (
            _get_read_error(store, file["path"])
            if file["bytes"]
            else EMPTY_FILE_MESSAGE
        ):
            path = quote(f"{uri_path(uri)}/{file['path']}", safe="/=")
            yield pa.record_batch(
                {"file": [f"{scheme}://{host}{path}"], "error": [error]}
            )


def _get_read_error(store: FileStore, name: str) -> str | None:
    """Return the error from reading a Parquet file, or None if it is valid.

    A file that cannot be opened is inaccessible rather than corrupt, so that fails the task.
    """
    with store.open(name) as stream:
        try:
            for _ in pq.ParquetFile(
                stream, page_checksum_verification=True
            ).iter_batches():
                pass
        except (OSError, pa.ArrowException) as error:
            return str(error)
    return None
