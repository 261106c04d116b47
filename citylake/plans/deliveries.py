"""Load delivered files from Bronze into Silver, keeping the latest valid version of each."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.operators.audit import file_outcomes
from citylake.operators.frames import union_tables
from citylake.plans.lake import Lake
from citylake.plans.steps import log_file_counts
from citylake.runtime import materialize
from citylake.sources.bronze import folder_date
from citylake.sources.paths import LakePath, staged

# Widths of the zero-padded prefix added to file names during cleaning to order their versions.
_VERSION_DIGITS, _TIME_DIGITS = 9, 19


@dataclass(frozen=True)
class FileFeed:
    """Configuration for transforming a feed's files into Silver rows.

    ``parse`` parses the files, ``unpack`` extracts raw rows in the schema of the feed's history,
    and ``clean`` converts those to Silver rows. ``claims`` selects rows from the parsed files or
    the cleaned output; each file version replaces the earlier rows that match them on ``keys``.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    unpack: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ("source_file",)
    claims: Callable[[DataFrame, DataFrame], DataFrame] = (
        lambda parsed, cleaned: cleaned
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of cleaned ``rows``, its upsert keys (``claimed``) and file ``counts`` by status."""

    rows: DataFrame
    claimed: DataFrame
    counts: dict[str, int]


def build_inventory(lake: Lake, feed: str) -> DataFrame:
    """List every ``delivery`` of each ``source_file`` in Bronze, numbered from 1.

    History entries sort first and have a ``row_count``. File entries have ``name``, ``version``
    and ``bytes``, and may be flagged as ``withdrawn``. No raw data is read.
    """
    withdrawn = lake.withdrawn_files(feed).read().select("name", "version").distinct()
    files = lake.bronze[feed].listing().drop("folder")
    files = files.join(
        withdrawn.withColumn("withdrawn", F.lit(True)), withdrawn.columns, "left"
    )
    history_by_file = lake.bronze_history(feed).files().groupBy("source_file")
    delivery_window = Window.partitionBy("source_file").orderBy(
        "version", "landed_ns", "name"
    )
    return (
        union_tables(history_by_file.agg(F.sum("row_count").alias("row_count")), files)
        .withColumn("delivery", F.row_number().over(delivery_window))
        .withColumn("withdrawn", F.isnotnull("withdrawn"))
    )


def find_pending_files(lake: Lake, feed: str) -> DataFrame:
    """Return the ``name`` and ``version`` of each Bronze file not yet loaded into Silver."""
    files = lake.bronze[feed].listing().select("name", "version")
    if lake.silver[feed].exists():
        files = files.join(
            lake.loaded_files(feed).read(), ["name", "version"], "left_anti"
        )
    return materialize(files)


def reset_loaded_files(lake: Lake, feed: str) -> None:
    """Clear the feed's loaded-files log so that the next load reprocesses every file."""
    if (load_log := lake.loaded_files(feed)).exists():
        load_log.overwrite(load_log.no_rows())


def get_loaded_landings(lake: Lake, feed: str) -> set[str]:
    """Return the feed's history landings that have been fully loaded into Silver."""
    manifest_path = _landings_manifest_path(lake, feed)
    return (
        set(json.loads(manifest_path.read_text())) if manifest_path.exists() else set()
    )


def save_loaded_landings(lake: Lake, feed: str, landings: Iterable[str]) -> None:
    """Overwrite the manifest read by ``get_loaded_landings`` with ``landings``."""
    _landings_manifest_path(lake, feed).rewrite(json.dumps(sorted(landings)))


@contextmanager
def cleaning(
    lake: Lake,
    feed: FileFeed,
    requested_files: DataFrame,
    history: DataFrame | None = None,
) -> Iterator[Delivery]:
    """Clean the requested Bronze files and any later versions, yielding a ``Delivery`` to write.

    Files that produce no rows are logged in ``skipped_files``: invalid files, files ``superseded``
    by a later version and files ``withdrawn`` by a rollback. Files are marked as loaded only after
    the ``with`` block succeeds, so an interrupted load is retried on the next run. If the Silver
    table does not exist, any leftover loaded-files log is reset first.

    Raw ``history`` rows are also cleaned and included, unless a file supersedes them.
    """
    if not lake.silver[feed.name].exists():
        reset_loaded_files(lake, feed.name)
    with _resolve_latest_versions(lake, feed, requested_files) as (
        rows,
        upsert_keys,
        outcomes,
    ):
        withdrawn = lake.withdrawn_files(feed.name).read()
        withdrawn_outcomes = withdrawn.join(
            requested_files, ["name", "version"], "left_semi"
        ).select("source_file", F.lit("withdrawn").alias("status"))
        counts = _report_outcomes(
            lake, feed.name, outcomes.unionByName(withdrawn_outcomes)
        )
        if history is None:
            yield Delivery(rows, upsert_keys, counts)
        else:
            with (
                _apply_corrections(
                    feed, feed.clean(history), rows, upsert_keys
                ) as merged,
                staged(merged) as staged_rows,
            ):
                yield Delivery(staged_rows, upsert_keys, counts)
    if counts:
        lake.loaded_files(feed.name).append(requested_files.hint("rebalance"))


@contextmanager
def rows_from_bronze(
    lake: Lake, feed: FileFeed, select_files: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield Silver rows recomputed from Bronze alone: the history with file corrections applied.

    ``select_files`` picks the files to clean from a DataFrame with a ``source_file`` column and,
    where available, ``bronze_date``.
    """
    history = lake.bronze_history(feed.name)
    bronze_folder = lake.bronze[feed.name]
    history_rows = feed.clean(
        history.read(select_files(history.files().drop("row_count")))
    )
    if not bronze_folder.exists():
        yield history_rows
        return
    requested_files = select_files(
        bronze_folder.listing().withColumn("bronze_date", folder_date())
    )
    with (
        _resolve_latest_versions(lake, feed, requested_files) as (rows, upsert_keys, _),
        _apply_corrections(feed, history_rows, rows, upsert_keys) as merged,
    ):
        yield merged


@contextmanager
def _apply_corrections(
    feed: FileFeed, history_rows: DataFrame, rows: DataFrame, upsert_keys: DataFrame
) -> Iterator[DataFrame]:
    """Yield the union of ``rows`` and the ``history_rows`` with no match in ``upsert_keys``."""
    with staged(upsert_keys.select(*feed.keys).distinct()) as corrected_keys:
        yield rows.unionByName(
            history_rows.join(corrected_keys, corrected_keys.columns, "left_anti")
        )


@contextmanager
def _resolve_latest_versions(
    lake: Lake, feed: FileFeed, requested_files: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the non-superseded rows, all upsert keys and the ``status`` of each file version."""
    version_prefix = F.lpad("version", _VERSION_DIGITS, "0"), F.lpad(
        "landed_ns", _TIME_DIGITS, "0"
    )
    files = lake.bronze[feed.name].read(
        requested_files, but=lake.withdrawn_files(feed.name).read()
    )
    prefixed_files = files.withColumn(
        "source_file", F.concat(*version_prefix, "source_file")
    )
    with (
        staged(feed.parse(prefixed_files)) as parsed,
        staged(feed.clean(feed.unpack(parsed))) as cleaned,
        staged(
            _find_superseded_claims(feed.claims(parsed, cleaned), feed.keys)
        ) as superseded_keys,
    ):
        latest_rows = _split_delivery_number(cleaned).join(
            superseded_keys, ["number", *feed.keys], "left_anti"
        )
        superseded_files = superseded_keys.filter("is_wholly").select(
            "number", "source_file", "is_wholly"
        )
        status = F.when(F.col("is_wholly"), "superseded").otherwise(F.col("status"))
        outcomes = (
            _split_delivery_number(file_outcomes(parsed, cleaned))
            .join(superseded_files.distinct(), ["number", "source_file"], "left")
            .select("source_file", status.alias("status"))
        )
        yield latest_rows.select(cleaned.columns), _split_delivery_number(
            feed.claims(parsed, cleaned)
        ), outcomes


def _landings_manifest_path(lake: Lake, feed: str) -> LakePath:
    """Return the manifest path, kept inside Silver so that overwriting the table invalidates it."""
    return LakePath(lake.spark, f"{lake.silver[feed].path}/_landings.json")


def _split_delivery_number(rows: DataFrame) -> DataFrame:
    prefix_length = F.lit(_VERSION_DIGITS + _TIME_DIGITS)
    delivery_number = F.left("source_file", prefix_length)
    file_name = F.substr("source_file", prefix_length + 1)
    return rows.withColumns({"number": delivery_number, "source_file": file_name})


def _find_superseded_claims(
    upsert_keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return keys superseded by a later version; ``is_wholly`` flags fully superseded files."""
    is_outdated = F.col("number") < F.max("number").over(
        Window.partitionBy(*key_columns)
    )
    file_version_window = Window.partitionBy("source_file", "number")
    return (
        _split_delivery_number(upsert_keys.select(*key_columns).distinct())
        .repartition("source_file")
        .withColumn("is_outdated", is_outdated)
        .withColumn("is_wholly", F.every("is_outdated").over(file_version_window))
        .filter("is_outdated")
        .drop("is_outdated")
    )


def _report_outcomes(lake: Lake, feed: str, outcomes: DataFrame) -> dict[str, int]:
    counts = log_file_counts(f"Cleaning {feed}", outcomes)
    if counts.keys() - {"cleaned"}:
        skipped = outcomes.filter(F.col("status") != "cleaned").hint("rebalance")
        lake.skipped_files(feed).append(
            skipped.withColumn("seen_at", F.current_timestamp())
        )
    return counts
