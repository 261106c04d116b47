"""Download station-year files from the weather archive on the executors."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from urllib.error import URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.runtime import materialize
from citylake.sources.bronze import BronzeFolder
from citylake.sources.files import FileStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """A source of downloadable files and its retry policy.

    ``prepare`` converts ``source_file`` rows into requests, and ``fetch`` returns the bytes for one
    request. ``fetch`` raises ``FileNotFoundError`` for a missing file, which is not retried. Other
    I/O and HTTP errors are retried after each delay in ``retry_waits``, in seconds.
    """

    prepare: Callable[[DataFrame], DataFrame]
    fetch: Callable[[dict], bytes]
    retry_waits: Sequence[float] = (1, 2)


def url_archive(base_url: str, connections: int = 10, timeout: float = 60) -> Archive:
    """Create an archive that fetches ``<base_url>/<source_file>`` using ``connections`` tasks."""
    return Archive(
        prepare=lambda manifest_df: manifest_df.repartition(connections, "source_file"),
        fetch=partial(_fetch_url, base_url.rstrip("/"), timeout),
    )


def table_archive(files: DataFrame) -> Archive:
    """Create an archive backed by a table of ``source_file`` and ``content``.

    A null ``content`` represents a failed download.
    """
    mirror_df = files.select(
        "source_file", F.col("content").cast("binary"), F.lit(True).alias("listed")
    )
    return Archive(
        prepare=lambda manifest_df: manifest_df.join(mirror_df, "source_file", "left"),
        fetch=_fetch_mirrored,
        retry_waits=(0, 0),
    )


def download(
    manifest_df: DataFrame, archive: Archive, bronze: BronzeFolder
) -> DataFrame:
    """Download each ``source_file`` in the manifest to Bronze and return its ``status``.

    The status is ``downloaded`` or ``unavailable``. Task retries are idempotent: files written by
    an earlier attempt are not fetched again.
    """
    requests_df = archive.prepare(manifest_df.select("source_file").distinct())
    download_partition = partial(
        _download_files, bronze.uri, archive.fetch, archive.retry_waits
    )
    status_df = requests_df.withColumn("name", bronze.stored_name()).mapInArrow(
        download_partition, "source_file string, status string"
    )
    return materialize(status_df)


def _download_files(
    uri: str,
    fetch: Callable,
    retry_waits: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)

    def download_file(request: dict) -> str:
        for delay in (0, *retry_waits):
            time.sleep(delay)
            try:
                if not store.holds(request["name"]):
                    store.put(request["name"], [fetch(request)])
                return "downloaded"
            except FileNotFoundError:
                break
            except (OSError, HTTPException) as error:
                log.info("Fetching %s failed: %s", request["source_file"], error)
        return "unavailable"

    for batch in batches:
        statuses = pa.array(
            [download_file(request) for request in batch.to_pylist()], pa.string()
        )
        yield pa.record_batch({"source_file": batch["source_file"], "status": statuses})


def _fetch_url(base_url: str, timeout: float, request: dict) -> bytes:
    url = f"{base_url}/{quote(request['source_file'])}"
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.read()
    except URLError as error:
        if getattr(error, "code", None) == 404 or isinstance(
            error.reason, FileNotFoundError
        ):
            raise FileNotFoundError(url) from error
        raise


def _fetch_mirrored(request: dict) -> bytes:
    if not request["listed"]:
        raise FileNotFoundError(request["source_file"])
    if request["content"] is None:
        raise OSError("the archive did not deliver it")
    return request["content"]
