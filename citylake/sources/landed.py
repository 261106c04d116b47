"""Readers for raw feed tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from citylake import schemas


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``schemas.LANDED`` tables."""
    return spark.read.schema(schemas.LANDED[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the ``schemas.LANDED`` tables as a Parquet file stream.

    Set ``files_per_batch`` only if no ``source_file`` spans multiple Parquet files.
    """
    reader = spark.readStream.schema(schemas.LANDED[name])
    # Use a glob so that the path can be either a single file or a directory.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.options(**stream_options(files_per_batch)).parquet(path_glob)


def stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options that also pick up files with old modification times."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}
