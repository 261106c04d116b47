"""Helpers for adding columns to a DataFrame without colliding with its existing column names."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.runtime import get_shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once despite downstream filters."""
    temp_col = _temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the columns returned by ``derive_columns``.

    ``lookup_df`` must be unique on its ``key`` column. ``derive_columns`` receives the remaining
    lookup columns as a struct, which is null for unmatched rows.
    """
    key_col = _temp_column_name()
    struct_col = _temp_column_name()
    value_cols = [name for name in lookup_df.columns if name != "key"]
    struct_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = df.withColumn(key_col, key).join(struct_df, key_col, "left")
    return joined_df.withColumns(dict(derive_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def salted_join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like ``join_lookup``, but salt the join to handle skewed keys such as a very large site.

    A hot key gets one salt bucket per average partition's worth of rows, and its lookup row is
    replicated to each bucket. The salt comes from the input partition id, which spreads even
    identical rows and is stable across task retries.
    """
    hot_keys = _find_hot_keys(df, key)
    salt_counts = F.map_from_arrays(
        *[
            F.lit([*values]).cast("array<long>")
            for values in (hot_keys, hot_keys.values())
        ]
    )

    def num_salts(join_key: Column) -> Column:
        return F.coalesce(F.try_element_at(salt_counts, F.xxhash64(join_key)), F.lit(1))

    def add_salt(join_key: Column, salt: Column) -> Column:
        return F.struct(join_key.alias("key"), salt.alias("part"))

    salt_col = _temp_column_name()
    lookup_key = F.col("key")
    replicated_df = (
        lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts(lookup_key) - 1))
        )
        .withColumn("key", add_salt(lookup_key, F.col(salt_col)))
        .drop(salt_col)
    )
    return join_lookup(
        df,
        add_salt(key, F.spark_partition_id() % num_salts(key)),
        replicated_df,
        derive_columns,
    )


def select_one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` on ``key`` and keep only the keys in the single-column ``keys_df``."""
    key_col = _temp_column_name()
    matched_df = (
        df.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(keys_df.toDF(key_col), key_col, "left_semi")
    )
    return matched_df.drop(key_col)


def _find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if it has more rows than an average shuffle partition, so there are always fewer
    hot keys than shuffle partitions, regardless of table size.
    """
    rows_per_partition = max(df.count() / get_shuffle_partitions(df.sparkSession), 1)
    salt_counts_df = df.groupBy(F.xxhash64(key)).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("shares")
    )
    return dict(salt_counts_df.filter(F.col("shares") > 1).collect())


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
