"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORT_BUFFER_BYTES = 64 << 20

_ROWS_PER_BATCH = 10_000


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_labels(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named tables, prepending each row's source table name as ``label_column``."""
    return union_tables(
        *[
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in tables.items()
        ]
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed to the scan."""
    return rows.filter(
        reduce(lambda left, right: left & right, map(F.isnotnull, columns))
    )


def explode_variants(variants: Sequence[Mapping[str, object]]) -> Column:
    """Build a ``select`` generator that emits one row per variant, with its keys as columns.

    Values may be columns or literals, so this works as an unpivot that can include label columns.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in v.items()])
        for v in variants
    ]
    return F.inline(F.array(*structs))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that are filtered on later. Catalyst pushes a filter below a
    projection by inlining the projected expression, which re-evaluates it for every reference.
    Filters on a generator's output cannot be pushed below the generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, explode_variants([columns]))


def sort_within_chunks(
    rows: DataFrame, *columns: str, stretch_bytes: int = SORT_BUFFER_BYTES
) -> DataFrame:
    """Cluster rows with equal ``columns`` within each chunk of about ``stretch_bytes``.

    A shuffle compresses a few hundred rows at a time, so compression depends on similar rows being
    adjacent. Unlike sorting the whole partition, this does not spill to disk.
    """
    keyed_df = rows.withColumn("_alike", F.hash(*columns))
    return keyed_df.mapInArrow(partial(_sort_chunks, stretch_bytes), rows.schema)


def _sort_chunks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        chunk = [first_batch]
        buffered_bytes = first_batch.nbytes
        while buffered_bytes < size and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
        sorted_table = pa.Table.from_batches(chunk).combine_chunks().sort_by("_alike")
        yield from sorted_table.drop_columns("_alike").to_batches(_ROWS_PER_BATCH)
