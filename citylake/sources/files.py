"""Read and write individual files by name on executors, which Spark's writers do not support."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyarrow import fs

# Redeliveries of "a.csv" are stored in the same directory as "a.csv@2", "a.csv@3" and so on.
VERSION_SEPARATOR = "@"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z0-9]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)


class FileStore:
    """Access to files under a qualified URI on local or shared disk, HDFS or an object store."""

    def __init__(self, uri: str):
        scheme, host, path = _URI_PATTERN.fullmatch(uri).groups("")
        scheme = "s3" if scheme == "s3a" else scheme
        self._files, base_path = fs.FileSystem.from_uri(f"{scheme}://{host}/")
        self._root = base_path.rstrip("/") + path

    def holds(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{name}").is_file

    def entries(self, folder: str, recursive: bool) -> dict[str, fs.FileInfo]:
        """List the entries in ``folder``, keyed by path relative to the root."""
        selector = fs.FileSelector(
            f"{self._root}/{folder}".rstrip("/"), True, recursive
        )
        return {
            e.path[len(self._root) + 1 :]: e
            for e in self._files.get_file_info(selector)
        }

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{name}")

    def versions(
        self, name: str, start: int = 1, latest_known: int = 1
    ) -> Iterator[tuple[int, str, int]]:
        """Yield (version, versioned name, modification time) for each version from ``start`` on.

        Missing versions before ``latest_known`` are skipped, so a gap does not hide later ones.
        """
        for version in count(start):
            file_info = self._files.get_file_info(
                f"{self._root}/{_versioned_name(name, version)}"
            )
            if file_info.is_file:
                yield version, _versioned_name(name, version), file_info.mtime_ns or 0
            elif version >= latest_known:
                return

    def put(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        self._files.move(
            f"{self._root}/{self._draft(name, chunks)}", f"{self._root}/{name}"
        )

    def add_version(self, name: str, chunks: Iterable[bytes]) -> tuple[int, bool]:
        """Store ``chunks`` as the next version of ``name``, unless they duplicate an existing one.

        Returns the version number with this content and whether it was newly created.
        """
        temp_name = self._draft(name, chunks)
        existing_versions = list(self.versions(name))
        digest = self._digest(temp_name) if existing_versions else None
        for version, versioned_name, _ in reversed(existing_versions):
            if self._digest(versioned_name) == digest:
                self._files.delete_file(f"{self._root}/{temp_name}")
                return version, False
        version = len(existing_versions) + 1
        self._files.move(
            f"{self._root}/{temp_name}",
            f"{self._root}/{_versioned_name(name, version)}",
        )
        return version, True

    def _draft(self, target_name: str, chunks: Iterable[bytes]) -> str:
        temp_name = posixpath.join(
            posixpath.dirname(target_name), f".{uuid.uuid4().hex}.tmp"
        )
        self._files.create_dir(posixpath.dirname(f"{self._root}/{temp_name}"))
        with self._files.open_output_stream(
            f"{self._root}/{temp_name}", compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_name

    def _digest(self, name: str) -> bytes:
        digest = hashlib.sha256()
        with self.open(name) as stream:
            while block := stream.read(1 << 20):
                digest.update(block)
        return digest.digest()


def uri_path(uri: str) -> str:
    """Return the path component of a qualified URI."""
    return _URI_PATTERN.fullmatch(uri)["path"]


def _versioned_name(name: str, version: int) -> str:
    return name if version == 1 else f"{name}{VERSION_SEPARATOR}{version}"
