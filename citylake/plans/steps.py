"""Pipeline steps shared by the jobs of all feeds."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.operators.audit import count_by_status
from citylake.plans.lake import Lake
from citylake.runtime import run_concurrently
from citylake.sources.table import EmptyFileError, Table

log = logging.getLogger("citylake")

Operator = Callable[[DataFrame], DataFrame]


def log_file_counts(
    job: str, files_df: DataFrame, by: Sequence[str] = ()
) -> dict[str, int]:
    """Log and return file counts by status."""
    counts = {
        " ".join(key): count
        for *key, count in sorted(count_by_status(files_df, by).collect())
    }
    summary = ", ".join(f"{count} {status}" for status, count in counts.items())
    log.info("%s: %s", job, summary or "no files")
    return counts


def run_skipping_corrupt_files(
    lake: Lake, job: str, silver_table: Table, build: Callable[[Table], object]
) -> dict[str, str]:
    """Run ``build`` on a Silver table, retrying without the corrupt files if a read fails.

    Returns the corrupt files, including empty ones, with their errors, and records them in
    ``lake.damaged_files(job)``. The table is only scanned for corrupt files after a read failure,
    and is never modified.
    """
    try:
        build(silver_table)
        return {}
    except (EmptyFileError, Py4JJavaError, PySparkException) as error:
        is_read_error = isinstance(error, EmptyFileError) or "FAILED_READ_FILE" in str(
            error
        )
        if not (is_read_error and (corrupt_files := silver_table.damaged_files())):
            raise
    log_corrupt_files(lake, job, corrupt_files)
    build(silver_table.without(corrupt_files))
    return corrupt_files


def log_corrupt_files(lake: Lake, job: str, corrupt_files: Mapping[str, str]) -> None:
    """Log each corrupt file with its error and append it to ``lake.damaged_files(job)``."""
    for file, error in corrupt_files.items():
        log.warning("Job %s cannot read the file %s: %s", job, file, error)
    errors_df = lake.spark.createDataFrame(
        list(corrupt_files.items()), "file string, error string"
    )
    lake.damaged_files(job).append(
        errors_df.coalesce(1).withColumn("seen_at", F.current_timestamp())
    )


def has_data(df: DataFrame, dataset_name: str) -> bool:
    """Return whether ``df`` has any rows, logging a warning if it is empty."""
    is_empty = df.isEmpty()
    if is_empty:
        log.warning("There is no %s data, so nothing is built from it.", dataset_name)
    return not is_empty


def write_gold(
    lake: Lake, silver_df: DataFrame, builders: Mapping[str, Operator]
) -> None:
    """Overwrite each named Gold table. Each write scans only the Silver columns it needs."""

    def write(name: str) -> None:
        lake.gold(name).overwrite(builders[name](silver_df))

    run_concurrently(lake.spark, [partial(write, name) for name in builders])


def write_reports(lake: Lake, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
    """Overwrite each named report table."""

    def write(name: str) -> None:
        lake.write_report(name, builders[name]())

    run_concurrently(lake.spark, [partial(write, name) for name in builders])
