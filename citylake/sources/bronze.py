"""Bronze layer: every version of each feed's raw files, stored exactly as delivered."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.runtime import materialize, get_shuffle_partitions
from citylake.sources.files import VERSION_SEPARATOR, FileStore, uri_path
from citylake.sources.landed import stream_options
from citylake.sources.listing import list_files
from citylake.sources.paths import URI_ORIGIN_PATTERN, LakePath

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PLAIN_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9._-]*\.[A-Za-z]+\z"
_VERSION_PATTERN = rf"{VERSION_SEPARATOR}([2-9]|[1-9][0-9]{{1,8}})\z"
_ENCODED_MARKER = "~"
# URL encoding does not escape these, but Hadoop treats them as a glob or a hidden-file prefix.
_HADOOP_SPECIAL_CHARS = "*_"

_CONTENT_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "version": pa.int32(),
        "landed_ns": pa.int64(),
        "content": pa.binary(),
    }
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {"name": pa.string(), "version": pa.int32(), "status": pa.string()}
)
_BATCH_ROWS, _BATCH_BYTES = 1000, 1 << 20


@dataclass(frozen=True)
class BronzeFolder:
    """Raw file storage for one feed. ``name`` is the relative storage path of a ``source_file``.

    ``subfolder`` is a SQL expression for a file's target directory, including the trailing slash.
    If ``names_hold_folder`` is set, ``source_file`` must start with that directory. File names are
    untrusted input: those that lack the required prefix, could escape the directory or would be
    hidden from Spark are stored URL-encoded with a ``~`` prefix and decoded on read.
    """

    spark: SparkSession
    path: str
    subfolder: str
    names_hold_folder: bool = True

    @property
    def uri(self) -> str:
        return str(LakePath(self.spark, self.path))

    def exists(self) -> bool:
        return LakePath(self.spark, self.path).exists()

    def stored_name(self) -> Column:
        """Return an expression that maps ``source_file`` to its storage ``name``."""
        folder = F.expr(self.subfolder)
        source_file = F.col("source_file")
        name = source_file if self.names_hold_folder else F.concat(folder, source_file)
        is_plain = name.startswith(folder) & F.substr(name, F.length(folder) + 1).rlike(
            _PLAIN_NAME_PATTERN
        )
        encoded = F.url_encode(source_file)
        for character in _HADOOP_SPECIAL_CHARS:
            encoded = F.replace(
                encoded, F.lit(character), F.lit(f"%{ord(character):02X}")
            )
        return F.when(is_plain, name).otherwise(
            F.concat(folder, F.lit(_ENCODED_MARKER), encoded)
        )

    def land(self, files: DataFrame) -> DataFrame:
        """Write each row's ``content`` as a UTF-8 file, never overwriting an existing one.

        Returns each ``source_file`` with its ``name``, ``version`` and ``status``. The status is
        ``landed`` for a new name and ``redelivered`` for a new version of an existing name. Content
        that duplicates any existing version is ``skipped``, so replaying an old delivery cannot
        undo a correction. Null content is marked ``failed`` and gets no version.
        """
        return self._write(files, (b"", b"", b""))

    def land_json_arrays(
        self, elements: DataFrame, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Like ``land``, but write the rows of each ``source_file`` as one JSON array.

        Elements are streamed to the file in ``sort_columns`` order, without buffering the array.
        """
        ordered = elements.repartition("source_file").sortWithinPartitions(
            "source_file", *sort_columns
        )
        return self._write(ordered, (b"[\n", b",\n", b"\n]\n"))

    def listing(self) -> DataFrame:
        """Like ``read``, but return each file's size in ``bytes`` instead of its content."""
        files = list_files(self.spark, self.uri)
        return self._named(
            files.select(*_parse_name_and_version(F.col("path")), "bytes", "landed_ns")
        )

    def read(
        self, requested: DataFrame | None = None, but: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per file version, with ``source_file``, ``content`` and file metadata.

        If ``requested`` is given, skip the directory listing and read each ``name`` from its lowest
        requested ``version`` onward. A name with a null version is returned with null content. The
        (``name``, ``version``) pairs in ``but`` are excluded.
        """
        version_ranges = (
            (self.listing() if requested is None else requested)
            .repartition(get_shuffle_partitions(self.spark), "name")
            .groupBy("name")
            .agg(F.min("version"), F.max("version"))
        )
        if but is None:
            requests = version_ranges.withColumn(
                "left_out", F.lit(None).cast("array<int>")
            )
        else:
            excluded_versions = but.groupBy("name").agg(F.collect_set("version"))
            requests = version_ranges.join(excluded_versions, "name", "left")
        schema = "name string, version int, landed_ns bigint, content binary"
        return self._as_text(
            requests.mapInArrow(partial(_read_files, self.uri), schema)
        )

    def versions_of(self, files: DataFrame) -> DataFrame:
        """Return each stored ``name`` and ``version`` of ``files``, without a directory listing."""
        first_versions = files.select(
            self.stored_name().alias("name"), F.lit(1).alias("version")
        )
        return self.read(first_versions.filter(F.isnotnull("name"))).select(
            "name", "version"
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Like ``read``, but return a streaming DataFrame of incoming files."""
        LakePath(self.spark, self.path).make_folder()
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        options = {"recursiveFileLookup": True, **stream_options(files_per_batch)}
        absolute_path = F.regexp_replace("path", URI_ORIGIN_PATTERN, "")
        relative_path = F.substr(absolute_path, F.lit(len(uri_path(self.uri)) + 2))
        files = reader.options(**options).load(self.path)
        return self._as_text(
            files.select(*_parse_name_and_version(relative_path), "content")
        )

    def _as_text(self, files: DataFrame) -> DataFrame:
        text = F.make_valid_utf8(F.col("content").cast("string"))
        return self._named(files).withColumn("content", text)

    def _named(self, files: DataFrame) -> DataFrame:
        basename = F.substring_index("name", "/", -1)
        decoded = F.when(
            basename.startswith(_ENCODED_MARKER),
            F.try_url_decode(F.substr(basename, F.lit(2))),
        )
        source_file = F.coalesce(
            decoded, F.col("name") if self.names_hold_folder else basename
        )
        folder = F.regexp_extract("name", "^.*/", 0)
        return files.select(
            source_file.alias("source_file"), folder.alias("folder"), "*"
        )

    def _write(
        self, df: DataFrame, delimiters: tuple[bytes, bytes, bytes]
    ) -> DataFrame:
        chunks = df.select(
            self.stored_name().alias("name"), F.col("content").cast("binary")
        )
        write_partition = partial(_write_files, self.uri, delimiters)
        write_results = chunks.mapInArrow(
            write_partition, "name string, version int, status string"
        )
        return materialize(self._named(write_results).drop("folder"))


def with_bronze_date(files: DataFrame) -> DataFrame:
    """Add ``bronze_date`` from the ``date=YYYY-MM-DD`` partition and drop files without one."""
    return files.withColumn("bronze_date", folder_date()).filter(
        F.isnotnull("bronze_date")
    )


def folder_date() -> Column:
    """Extract the partition date from ``folder``, or null if it has no valid date."""
    return F.regexp_extract("folder", "(?:^|/)date=([^/]+)/", 1).try_cast("date")


def _parse_name_and_version(path: Column) -> list[Column]:
    version = F.coalesce(
        F.regexp_extract(path, _VERSION_PATTERN, 1).try_cast("int"), F.lit(1)
    )
    return [
        F.regexp_replace(path, _VERSION_PATTERN, "").alias("name"),
        version.alias("version"),
    ]


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return _to_record_batches(
        _iter_file_contents(FileStore(uri), requests), _CONTENT_SCHEMA
    )


def _iter_file_contents(store: FileStore, requests: Iterable[tuple]) -> Iterator[tuple]:
    for name, min_version, max_version, excluded_versions in requests:
        if min_version is None:
            yield name, 0, 0, None
            continue
        for version, versioned_name, landed_ns in store.versions(
            name, min_version, max_version
        ):
            if version in (excluded_versions or ()):
                continue
            with store.open(versioned_name) as file:
                yield name, version, landed_ns, file.read()


def _to_record_batches(
    files: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch small files to reduce per-batch overhead. A large file triggers an immediate flush."""
    buffer, buffered_bytes = [], 0
    for file in files:
        buffer.append(file)
        buffered_bytes += len(file[-1] or b"")
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _write_files(
    uri: str, delimiters: tuple[bytes, bytes, bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same name as one file, joined and wrapped by ``delimiters``."""
    prefix, separator, suffix = delimiters

    def concat_by_name(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
        names = pc.run_end_encode(batch["name"])
        runs = pa.ListArray.from_arrays(
            [0, *names.run_ends.to_pylist()], batch["content"]
        )
        contents = pc.binary_join(runs, pa.scalar(separator, batch["content"].type))
        return zip(names.values.to_pylist(), (content.as_py() for content in contents))

    def iter_chunks(
        first_chunk: bytes, remaining: Iterator[tuple[str, bytes]]
    ) -> Iterator[bytes]:
        yield prefix + first_chunk
        yield from (separator + chunk for _, chunk in remaining)
        yield suffix

    def write_file(name: str, parts: Iterator[tuple[str, bytes | None]]) -> tuple:
        if (first_chunk := next(parts)[1]) is None:
            return name, None, "failed"
        version, is_new = store.add_version(name, iter_chunks(first_chunk, parts))
        status = (
            "skipped" if not is_new else "landed" if version == 1 else "redelivered"
        )
        return name, version, status

    store = FileStore(uri)
    files = groupby(
        (part for batch in batches for part in concat_by_name(batch)), itemgetter(0)
    )
    return _to_record_batches(
        (write_file(name, parts) for name, parts in files), _WRITE_RESULT_SCHEMA
    )
