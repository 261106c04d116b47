"""Bronze history: raw feed rows that were delivered as tables rather than files."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators.frames import sort_within_chunks
from citylake.operators.reconcile import compare_fingerprints, compute_fingerprints
from citylake.sources.paths import LakePath, staged
from citylake.sources.table import Table

# Partition value: the date or leading year in the file name, or 'undated' if it has neither.
_PERIOD_EXPR = """coalesce(
    regexp_substr(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9]{4}(?=/)'), 'undated')"""


class CorruptHistoryError(RuntimeError):
    """Raised when the history's row count does not match its manifests."""


@dataclass(frozen=True)
class History:
    """Append-only store of raw rows with a ``source_file``, written in batches called landings.

    Spark does not commit a job's output files atomically, and one source file's rows can span
    several of them. Each landing therefore writes its rows and a manifest to its own directories,
    followed by a commit marker. Only committed landings are read, so each source file is ingested
    completely or not at all, and output from an interrupted landing is ignored.

    The manifest records each file's row count and fingerprint, which are used to detect data loss
    and to verify that a backup matches the original.

    Rows are clustered by the ``alike`` columns to improve shuffle compression.
    """

    spark: SparkSession
    path: str
    schema: str
    alike: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self.landings())

    def landings(self) -> set[str]:
        """Return the IDs of all committed landings."""
        return set(self._markers.children())

    def land(self, rows: DataFrame) -> int:
        """Append rows from source files not yet ingested, and return the number of new files."""
        new_rows = rows.join(
            self.files().select("source_file"), "source_file", "left_anti"
        )
        if new_rows.isEmpty():
            return 0
        landing_id = uuid.uuid4().hex
        manifest = self._table(f"files/landing={landing_id}", self._manifest_schema)
        manifest.overwrite(
            compute_fingerprints(
                self._write(landing_id, new_rows), manifest.columns[:-2]
            )
        )
        file_count = manifest.read().count()
        (self._markers / landing_id).create(f"{file_count} files\n")
        return file_count

    def files(self, landing_ids: Iterable[str] | None = None) -> DataFrame:
        """Return each file's ``source_file``, ``row_count`` and, if present, ``bronze_date``.

        Only manifests are read. If ``landing_ids`` is given, return only files from those landings.
        """
        return self._manifests(landing_ids).drop("fingerprint")

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those of ``files``, pruning partitions by day or year.

        Raises ``CorruptHistoryError`` if the row count does not match the manifests, so that no
        table is rebuilt from incomplete data.
        """
        rows = self._rows(self._replaced_parts(), files)
        manifest = _filter_by_source_files(self.files(), files)
        count_deltas = (
            rows.select(F.lit(-1)).union(manifest.select("row_count")).toDF("rows")
        )
        if self.exists() and (
            missing_count := count_deltas.agg(F.sum("rows")).first()[0]
        ):
            raise CorruptHistoryError(
                f"{self.path} holds {abs(missing_count)} rows {'fewer' if missing_count > 0 else 'more'} than were "
                "landed. Verify the history to name the files."
            )
        return rows

    def verify(self) -> DataFrame:
        """Scan all rows and return the ``compare_fingerprints`` status of each ``source_file``.

        Rows in unreadable Parquet files are treated as missing.
        """
        return self._against_manifests(self._rows(self._damaged_parts()))

    def restore(self, backup: DataFrame) -> int:
        """Restore missing rows from ``backup`` and return the number of source files repaired.

        A file's backup is used only if it is complete and matches the manifest exactly. Only the
        missing rows are written, as a landing without a manifest, so an interrupted or repeated
        restore creates no duplicates. Unreadable Parquet files are left in place but no longer read.
        """
        corrupt_parts = self._damaged_parts()
        landing_id = uuid.uuid4().hex
        mismatches = self._against_manifests(self._rows(corrupt_parts)).filter(
            "status != 'equal'"
        )
        with staged(mismatches.select("source_file")) as mismatched_files:
            backup_rows = _filter_by_source_files(backup, mismatched_files).select(
                self._columns
            )
            verified_backups = self._against_manifests(backup_rows).filter(
                "status = 'equal'"
            )
            with staged(verified_backups.select("source_file")) as files:
                missing = _filter_by_source_files(backup_rows, files).exceptAll(
                    self._rows(corrupt_parts, files)
                )
                file_count = (
                    self._write(landing_id, missing)
                    .select("source_file")
                    .distinct()
                    .count()
                )
        if corrupt_parts or self._replaced.exists():
            self._replaced.rewrite(json.dumps(corrupt_parts))
        if file_count:
            (self._markers / landing_id).create(f"lost rows of {file_count} files\n")
        return file_count

    @property
    def _columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    @property
    def _row_schema(self) -> str:
        return f"{self.schema}, period string"

    @property
    def _manifest_schema(self) -> str:
        date_field = "bronze_date date," if "bronze_date" in self._columns else ""
        return f"source_file string, {date_field} row_count bigint, fingerprint decimal(38, 0)"

    @property
    def _markers(self) -> LakePath:
        return LakePath(self.spark, f"{self.path}/complete")

    @property
    def _replaced(self) -> LakePath:
        return LakePath(self.spark, f"{self.path}/replaced_parts.json")

    def _partitions(self, landing_ids: Iterable[str] | None = None) -> list[tuple[str]]:
        return [
            (name,)
            for name in sorted(self.landings() if landing_ids is None else landing_ids)
        ]

    def _replaced_parts(self) -> list[str]:
        return json.loads(self._replaced.read_text()) if self._replaced.exists() else []

    def _damaged_parts(self) -> list[str]:
        return list(self._by_landing("rows", self._row_schema).damaged_files())

    def _write(self, landing_id: str, rows: DataFrame) -> DataFrame:
        """Write a landing's rows and return them as read back from storage."""
        rows = sort_within_chunks(rows, *self.alike) if self.alike else rows
        layout = {"partition_by": ["period"], "sort_by": [*self.alike, "source_file"]}
        table = self._table(f"rows/landing={landing_id}", self._row_schema, **layout)
        table.overwrite(rows.withColumn("period", F.expr(_PERIOD_EXPR)))
        return table.read().select(self._columns)

    def _rows(
        self, excluded_parts: Iterable[str], files: DataFrame | None = None
    ) -> DataFrame:
        table = self._by_landing("rows", self._row_schema).without(excluded_parts)
        rows = table.read_partitions(self._partitions())
        if files is not None:
            periods = [
                period
                for (period,) in files.selectExpr(_PERIOD_EXPR).distinct().collect()
            ]
            rows = rows.filter(F.col("period").isin(periods))
        return _filter_by_source_files(rows, files).select(self._columns)

    def _manifests(self, landing_ids: Iterable[str] | None = None) -> DataFrame:
        table = self._by_landing("files", self._manifest_schema)
        return table.read_partitions(self._partitions(landing_ids)).drop("landing")

    def _against_manifests(self, rows: DataFrame) -> DataFrame:
        keys = ["source_file"]
        return compare_fingerprints(
            self._manifests(), compute_fingerprints(rows, keys), keys
        )

    def _by_landing(self, name: str, schema: str) -> Table:
        return self._table(name, f"{schema}, landing string", partition_by=["landing"])

    def _table(self, name: str, schema: str, **layout) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, **layout)


def _filter_by_source_files(rows: DataFrame, files: DataFrame | None) -> DataFrame:
    return rows if files is None else rows.join(files, "source_file", "left_semi")
