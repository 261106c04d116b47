"""Per-group reconciliation of two large tables, without shuffling or sorting their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from citylake.operators.frames import union_with_labels


def compute_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and ``fingerprint``, the exact sum of its row hashes.

    The fingerprint is sensitive to every value and to duplicate rows, but not to row or column
    order. Each task pre-aggregates its own rows, so skewed keys add no extra cost.
    """
    fingerprint = F.sum(_row_hash(df.schema).cast("decimal(28, 0)")).alias(
        "fingerprint"
    )
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"), fingerprint)


def compare_fingerprints(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``expected_rows``, ``found_rows`` and ``status`` for each group in either input.

    The status is ``equal``, ``different``, ``missing`` (no actual rows) or ``unexpected`` (no
    expected rows). Partial aggregates for a group are summed, and null is a valid key. If a
    fingerprint is null, only the row counts are compared.
    """

    def sum_for_side(side: str, column: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    sides = {"expected": expected_df, "found": actual_df}
    expected_count, actual_count = (
        F.coalesce(sum_for_side(side, "row_count"), F.lit(0)) for side in sides
    )
    fingerprints_differ = sum_for_side("expected", "fingerprint") != sum_for_side(
        "found", "fingerprint"
    )
    status = (
        F.when(actual_count == 0, "missing")
        .when(expected_count == 0, "unexpected")
        .when((expected_count != actual_count) | fingerprints_differ, "different")
        .otherwise("equal")
    )
    aggregations = (
        expected_count.alias("expected_rows"),
        actual_count.alias("found_rows"),
        status.alias("status"),
    )
    return union_with_labels("side", sides).groupBy(*keys).agg(*aggregations)


def compare_tables(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast ``expected_df`` to the schema of ``actual_df`` and compare their fingerprints."""
    aligned_df = expected_df.select(
        *[F.col(field.name).cast(field.dataType) for field in actual_df.schema]
    )
    return compare_fingerprints(
        compute_fingerprints(aligned_df, keys),
        compute_fingerprints(actual_df, keys),
        keys,
    )


def _row_hash(schema: StructType) -> Column:
    """Hash all columns, with null flags and with nested values serialised as JSON.

    Spark's hash skips nulls, so a value that moved to another field would otherwise go undetected.
    """
    hash_inputs = []
    for name in sorted(schema.names):
        is_nested = isinstance(schema[name].dataType, (ArrayType, MapType, StructType))
        hash_inputs += [
            F.isnull(name),
            F.to_json(name, {"timeZone": "UTC"}) if is_nested else name,
        ]
    return F.xxhash64(*hash_inputs)
