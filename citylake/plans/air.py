"""Air-quality pipeline, from raw document ingestion to report tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.times import utc_date
from citylake.operators.air import report
from citylake.operators.air.clean import clean_air
from citylake.operators.air.levels import air_daily_with_streamed, daily_totals
from citylake.operators.frames import union_tables
from citylake.plans import air_index
from citylake.plans.air_index import CITY_DAY, SILVER_KEYS, under_their_days
from citylake.plans.deliveries import FileFeed, cleaning, find_pending_files
from citylake.plans.lake import Lake
from citylake.plans.steps import (
    has_data,
    log_file_counts,
    run_skipping_corrupt_files,
    write_reports,
)
from citylake.runtime import run_concurrently
from citylake.sources.bronze import with_bronze_date
from citylake.sources.formats import (
    air_documents,
    format_air_documents,
    parse_air_files,
)
from citylake.sources.paths import LakePath, staged, stored
from citylake.sources.table import Table

GOLD_TABLE = "daily_aggregates"


def build_file_feed(lake: Lake) -> FileFeed:
    return FileFeed(
        "air",
        parse=lambda files: parse_air_files(with_bronze_date(files)),
        unpack=air_documents,
        clean=lambda documents: clean_air(documents, lake.air_rules),
        keys=SILVER_KEYS,
    )


def land_documents(lake: Lake, documents: DataFrame) -> dict[str, int]:
    """Write each document to Bronze as raw JSON, in the folder for its ``bronze_date``."""
    return log_file_counts(
        "Air landing", lake.bronze_air.land(format_air_documents(documents))
    )


def read_bronze_files(lake: Lake) -> DataFrame:
    """Read the Bronze files, deriving ``bronze_date`` from each file's folder."""
    return with_bronze_date(lake.bronze_air.read())


def load_documents(lake: Lake, documents: DataFrame, defer_index: bool = False) -> None:
    """Clean nested documents and upsert them into Silver, replacing rows from the same files.

    The table's index is only needed for updates. With ``defer_index``, the initial load skips it
    and it is built lazily on the first update.
    """
    readings = clean_air(documents, lake.air_rules)
    if not _try_initial_load(lake, readings, defer_index):
        with staged(readings) as staged_readings:
            _upsert_silver(lake, staged_readings)


def load_files(lake: Lake, files: DataFrame) -> dict[str, int]:
    """Land JSON files in Bronze, load them into Silver and return file counts by status."""
    return load_bronze(lake, lake.bronze_air.land(files))


def load_bronze(
    lake: Lake,
    requested_files: DataFrame | None = None,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Load ``requested_files`` (default: all pending) from Bronze into Silver, skipping bad files.

    Raw ``history`` rows are loaded in the same write, unless those files supersede them.
    """
    requested_files = (
        find_pending_files(lake, "air") if requested_files is None else requested_files
    )
    with cleaning(lake, build_file_feed(lake), requested_files, history) as delivery:
        _upsert_silver(lake, delivery.rows)
    return delivery.counts


def reapply_corrections(lake: Lake, documents: DataFrame) -> None:
    """Reload Bronze files matching ``documents`` by name and day, since they take precedence."""
    if not lake.bronze_air.exists():
        return
    with staged(lake.bronze_air.versions_of(documents)) as corrections:
        if not corrections.isEmpty():
            load_bronze(lake, corrections)


def replace_files(lake: Lake, files: DataFrame, readings: DataFrame) -> None:
    """Replace all rows for each ``source_file`` in ``files`` with ``readings``, in every city."""
    cities = F.explode(F.lit([city.name for city in lake.cities])).alias("city")
    delete_keys = files.select("source_file", cities)
    if (totals_table := lake.streamed_air_totals).exists():
        totals_table.finish_interrupted_update()
        streamed_totals = air_index.streamed_totals_of_files(lake, delete_keys)
        totals_table.upsert(
            totals_table.no_rows(),
            SILVER_KEYS,
            retired=under_their_days(streamed_totals),
        )
    _upsert_silver(lake, readings, delete_keys)


def build_gold(
    lake: Lake, city: str | None = None, allow_empty: bool = False
) -> dict[str, str]:
    """Overwrite the Gold air table, or one city's partition.

    Like every update of this table, it combines Silver with the files ingested only by the daily
    stream. If there is no data, logs a warning and skips the write unless ``allow_empty`` is set.
    Returns the corrupt Silver files that were skipped, with their errors.
    """
    gold = lake.gold(GOLD_TABLE)
    city_filter = F.col("city") == city if city else F.lit(True)
    lake.streamed_air_totals.finish_interrupted_update()

    def build(table: Table) -> None:
        silver = table.read(city_filter)
        streamed_totals = air_index.streamed_totals(lake).filter(city_filter)
        if not (
            allow_empty or has_data(union_tables(silver, streamed_totals), "Silver air")
        ):
            return
        daily_aggregates = air_daily_with_streamed(silver, streamed_totals, held=silver)
        if city:
            gold.finish_interrupted_update()
            gold.replace_partitions([(city,)], daily_aggregates)
        else:
            gold.overwrite(daily_aggregates)

    return run_skipping_corrupt_files(lake, "gold_air", lake.silver_air, build)


def merge_late_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Land late-arriving JSON files, merge them into Silver and Gold, and return affected city-days.

    Only the Silver partitions containing those files or days are read. A corrupt or empty file in
    them aborts the merge before either table changes. Gold is updated first, from the post-merge
    state of Silver. If Silver went first, a failure between the two writes would lose the dates of
    the replaced rows and leave those days permanently stale in Gold.
    """
    _recover_interrupted_updates(lake)
    with (
        cleaning(lake, build_file_feed(lake), lake.bronze_air.land(files)) as delivery,
        staged(delivery.rows.select(SILVER_KEYS).distinct()) as upsert_keys,
    ):
        changed_rows = air_index.silver_of_files(lake, upsert_keys).unionByName(
            delivery.rows
        )
        dated_rows = changed_rows.withColumn("date", utc_date("timestamp"))
        affected_days = stored(
            _distinct_city_days(
                dated_rows, air_index.streamed_totals_of_files(lake, upsert_keys)
            )
        )
        unchanged_rows = air_index.silver_of_days(lake, affected_days).join(
            upsert_keys, SILVER_KEYS, "left_anti"
        )
        streamed_totals = air_index.streamed_totals(lake, affected_days)
        _update_gold(
            lake,
            affected_days,
            unchanged_rows.unionByName(delivery.rows),
            streamed_totals,
        )
        _upsert_silver(lake, delivery.rows)
    return affected_days


def aggregate_streamed_documents(
    lake: Lake, documents: DataFrame, compact: bool = False
) -> None:
    """Incrementally update Gold from ``documents`` without storing their readings in Silver.

    Only per-file totals are stored, and only the affected days are read. When existing totals are
    replaced, Gold is updated first, as in ``merge_late_files``. With ``compact``, small files in
    the affected partitions are compacted.

    This is idempotent: a retry after a failure at any point counts each file once. An interrupted
    write can leave totals in their own date's partition but not yet in that of their file's day,
    so both are checked for existing totals.
    """
    _recover_interrupted_updates(lake)
    totals_table = lake.streamed_air_totals
    with staged(
        daily_totals(clean_air(documents, lake.air_rules), ["source_file"])
    ) as new_totals:
        file_keys = new_totals.select(SILVER_KEYS)
        rows_to_write = under_their_days(new_totals)
        partition_sizes = totals_table.partition_sizes(rows_to_write)
        existing_totals = totals_table.read_partitions(partition_sizes).join(
            file_keys, SILVER_KEYS, "left_semi"
        )
        days = _distinct_city_days(new_totals, existing_totals)
        unchanged_totals = air_index.streamed_totals(lake, days).join(
            file_keys, SILVER_KEYS, "left_anti"
        )
        streamed_totals = unchanged_totals.unionByName(new_totals)
        update_gold = partial(
            _update_gold,
            lake,
            days,
            air_index.silver_of_days(lake, days),
            streamed_totals,
        )
        if existing_totals.isEmpty():
            _totals_folder(lake).make_folder()
            run_concurrently(
                lake.spark,
                [
                    update_gold,
                    partial(totals_table.append, rows_to_write, partition_sizes),
                ],
            )
        else:
            update_gold()
            totals_table.upsert(
                rows_to_write, SILVER_KEYS, retired=under_their_days(existing_totals)
            )
        if compact:
            totals_table.compact(only=partition_sizes)


def can_recompute_gold(lake: Lake) -> bool:
    """Return whether the Gold air table is absent or derives from Silver or the daily stream.

    The stream creates its totals folder before writing Gold, so this also holds when its first
    batch was interrupted before any totals were written.
    """
    has_source = lake.silver_air.exists() or _totals_folder(lake).exists()
    return has_source or not lake.gold(GOLD_TABLE).exists()


def refresh_days(lake: Lake, days: DataFrame) -> None:
    """Recompute the given city-days in Gold, reading only their partitions."""
    _recover_interrupted_updates(lake)
    readings = air_index.silver_of_days(lake, days)
    streamed_totals = air_index.streamed_totals(lake, days)
    _update_gold(lake, days, readings, streamed_totals)


def build_report(lake: Lake) -> None:
    """Overwrite the air-quality report tables. Raises ``NoDataError`` if Gold has no data."""
    aqi = report.air_quality_index(lake.gold(GOLD_TABLE).require())
    headings = report.SUMMARY_HEADINGS
    table_builders = {
        "air/summary": lambda: report.aqi_summary(aqi).withColumnsRenamed(headings),
        "air/gauges": lambda: report.worst_day_per_city(aqi),
        "air/level_bars": lambda: report.pollutant_levels(aqi),
        "air/radar": lambda: report.threshold_profile(aqi),
        "air/map": lambda: report.map_points(aqi, lake.cities),
        "air/heat_map": lambda: report.pollutant_zscores(aqi),
        "air/ranking": lambda: report.aqi_ranking(aqi),
    }
    write_reports(lake, table_builders)


def _update_gold(
    lake: Lake, days: DataFrame, readings: DataFrame, streamed_totals: DataFrame
) -> None:
    """Recompute the city-days in ``days`` from all their Silver readings and streamed totals."""
    # A Silver correction supersedes a streamed file even if it moves all readings to other days.
    silver_rows = readings.unionByName(
        air_index.silver_of_files(lake, streamed_totals.select(SILVER_KEYS))
    )
    refreshed = air_daily_with_streamed(readings, streamed_totals, silver_rows).join(
        days, CITY_DAY, "left_semi"
    )
    lake.gold(GOLD_TABLE).load(refreshed, CITY_DAY, retired=days)


def _try_initial_load(
    lake: Lake, readings: DataFrame, defer_index: bool = False
) -> bool:
    """Create Silver from ``readings`` in one pass; return False if the table already exists."""
    lake.silver_air.finish_interrupted_update()
    if lake.silver_air.exists():
        return False
    lake.silver_air.overwrite(readings)
    if not defer_index:
        air_index.rebuild(lake)
    return True


def _upsert_silver(
    lake: Lake, readings: DataFrame, delete_keys: DataFrame | None = None
) -> None:
    """Upsert ``readings`` into Silver, replacing rows from the same files or in ``delete_keys``."""
    if _try_initial_load(lake, readings):
        return
    file_keys = (
        (readings if delete_keys is None else delete_keys)
        .select(SILVER_KEYS)
        .distinct()
    )
    existing_locations = air_index.places_of_files(lake, file_keys)
    air_index.add(lake, readings)
    lake.silver_air.upsert(readings, SILVER_KEYS, retired=existing_locations)


def _recover_interrupted_updates(lake: Lake) -> None:
    for table in (lake.silver_air, lake.streamed_air_totals):
        table.finish_interrupted_update()


def _totals_folder(lake: Lake) -> LakePath:
    return LakePath(lake.spark, lake.streamed_air_totals.path)


def _distinct_city_days(*tables: DataFrame) -> DataFrame:
    return union_tables(*[table.select(CITY_DAY) for table in tables]).distinct()
