"""Directory listings, marker files and scratch directories on any file system Spark supports."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citylake.runtime import get_checkpoint_dir

# Matches the scheme and host at the start of a qualified URI.
URI_ORIGIN_PATTERN = "^[a-z0-9]+:(//[^/]*)?"

# A staged row can contain an entire file. Small row groups, with size checks from the first row,
# prevent the Parquet writer and Spark's vectorized reader from buffering hundreds of such rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writes and the original value of the shuffle cleanup setting.
_writers = Counter()
_own_settings = {}
_settings_lock = threading.Lock()

_stored_folders: "WeakKeyDictionary[DataFrame, ScratchFolder]" = WeakKeyDictionary()
_intermediates: "ContextVar[list[ScratchFolder]]" = ContextVar("intermediates")


class LakePath:
    """A path on one of the session's Hadoop file systems. ``str()`` returns its qualified URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._hadoop("Path")
        path = self._new_path(uri)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "LakePath":
        return self._at(f"{self}/{child}")

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _at(self, uri: str) -> "LakePath":
        """Return a path for ``uri`` on the same file system."""
        other = copy(self)
        other._path = self._new_path(uri)
        return other

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> Iterator[str]:
        """List the entry names in this directory, excluding hidden ones that Spark ignores."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a new file atomically by writing and renaming a temporary file."""
        self._draft(text).rename(self)

    def rewrite(self, text: str) -> None:
        """Like ``create``, but overwrite the file if it exists."""
        self._draft(text).replace(self)

    def _draft(self, text: str) -> "LakePath":
        temp_path = self._at(
            f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}.tmp"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def rename(self, target: "LakePath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def replace(self, target: "LakePath") -> None:
        """Like ``rename``, but overwrite ``target`` if it exists."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        get_file_context = self._hadoop("FileContext").getFileContext
        file_context = get_file_context(self._path.toUri(), self._files.getConf())
        file_context.rename(self._path, target._path, options)


class ScratchFolder:
    """A new, uniquely named scratch directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._own = LakePath(
            spark, f"{parent or get_checkpoint_dir(spark)}/citylake-{uuid.uuid4().hex}"
        )
        self._own.make_folder()

    def __str__(self) -> str:
        return str(self._own)

    def remove(self) -> None:
        self._own._files.delete(self._own._path, True)

    def remove_on_exit(self) -> None:
        self._own._files.deleteOnExit(self._own._path)


def find_empty_files(scan: DataFrame) -> list[str]:
    """Return the zero-byte files in a plain file scan, which Spark would silently skip.

    Reuses the scan's file index to avoid a second listing, and iterates over the files only if the
    scan would skip some of them.
    """
    plan = scan._jdf.queryExecution().sparkPlan().collectLeaves().head()
    all_files = plan.relation().location().allFiles()
    if all_files.size() == plan.selectedPartitions().totalNumberOfFiles():
        return []
    file_iter, empty_files = all_files.iterator(), []
    while file_iter.hasNext():
        if (file := file_iter.next()).getLen() == 0:
            empty_files.append(file.getPath().toUri().toString())
    return sorted(empty_files)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the checkpoint directory until the ``with`` block exits.

    Unlike a checkpoint, this allows column pruning on subsequent reads.
    """
    folder = ScratchFolder(rows.sparkSession)
    try:
        rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    finally:
        folder.remove()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and return the stored table.

    This truncates lineage and gives the planner accurate size statistics. Upstream shuffle files
    are no longer needed, so Spark is asked to clean them up once the write completes. The table is
    kept until ``release`` is called, an enclosing ``compute_and_store`` ends or the application exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark)
    folder.remove_on_exit()
    _intermediates.get([]).append(folder)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{folder}/rows", compression="zstd"
        )
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _stored_folders[table] = folder
    return table


def compute_and_store(compute: Callable[..., DataFrame], *args) -> DataFrame:
    """Return ``stored(compute(*args))`` and delete the intermediate tables it stored in this thread."""
    intermediate_folders = []
    try:
        token = _intermediates.set(intermediate_folders)
        try:
            rows = compute(*args)
        finally:
            _intermediates.reset(token)
        return stored(rows)
    finally:
        for folder in intermediate_folders:
            folder.remove()


def release(*tables: DataFrame) -> None:
    """Delete ``stored`` tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _stored_folders.pop(table, None):
            folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Threads may overlap; the last to exit restores the setting."""
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        if not _writers[session_id]:
            _own_settings[session_id] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _writers[session_id] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _writers[session_id] -= 1
            if not _writers[session_id]:
                del _writers[session_id]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _own_settings.pop(session_id))
