"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.domain import COUNTRY
from citylake.plans import air, bikes, cross, verify, weather
from citylake.plans.deliveries import build_inventory
from citylake.plans.lake import Lake
from citylake.plans.refresh import (
    STAGES,
    Feeds,
    land_history,
    rebuild_gold,
    refresh,
    restore_history,
    table_sizes,
)
from citylake.plans.repair import repair_silver
from citylake.plans.rollback import roll_back
from citylake.plans.steps import log
from citylake.queries.catalog import QUERIES
from citylake.session import build_session
from citylake.sources.archive import url_archive
from citylake.sources.formats import read_station_catalog
from citylake.sources.history import CorruptHistoryError
from citylake.sources.landed import read_landed
from citylake.sources.table import COMPACT_FILE_BYTES, EmptyFileError, NoDataError
from citylake.streaming.bronze import STREAMS

_REPORTS = {
    "weather": weather.build_report,
    "air": air.build_report,
    "cross": cross.build_report,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (CorruptHistoryError, EmptyFileError, NoDataError) as error:
        log.error("%s", error)
        return 1


def download_weather(args: argparse.Namespace) -> None:
    """Download missing station-year weather files into Bronze."""
    lake = _create_lake(args)
    catalog = read_station_catalog(lake.spark, args.catalog)
    archive = url_archive(args.archive_url, args.connections)
    weather.download_missing(
        lake, catalog, archive, args.year, args.earlier_years, args.country
    )


def collect_bikes(args: argparse.Namespace) -> None:
    """Ingest bike network API responses into Bronze, one snapshot per poll."""
    lake = _create_lake(args)
    networks = read_landed(lake.spark, args.data, "bike_networks")
    payloads = read_landed(lake.spark, args.data, "bike_payloads")
    bikes.collect_snapshots(lake, networks, payloads, args.country)


def land_air(args: argparse.Namespace) -> None:
    """Ingest air-quality documents into Bronze, one directory per day."""
    lake = _create_lake(args)
    air.land_documents(lake, read_landed(lake.spark, args.data, "air_snapshots"))


def land_tables(args: argparse.Namespace) -> None:
    """Backfill the Bronze history with raw rows from landed tables. Later files add to it."""
    lake = _create_lake(args)
    land_history(lake, Feeds.landed(lake.spark, args.data))


def refresh_lake(args: argparse.Namespace) -> None:
    """Build Silver, Gold and the cross table from Bronze or from landed tables."""
    lake = _create_lake(args)
    if args.data:
        feeds = Feeds.landed(lake.spark, args.data)
    else:
        feeds = Feeds(read_station_catalog(lake.spark, args.catalog))
    corrupt = refresh(lake, feeds, args.stage, args.run_id, args.reload)
    table_sizes(lake, corrupt).show(truncate=False)


def merge_files(args: argparse.Namespace) -> None:
    """Ingest a feed's late and redelivered files and merge them into Silver (and Gold for air)."""
    loaders = {
        "weather": weather.load_files,
        "bikes": bikes.load_files,
        "air": air.merge_late_files,
    }
    lake = _create_lake(args)
    loaders[args.feed](
        lake, read_landed(lake.spark, args.data, schemas.FILE_TABLES[args.feed])
    )


def list_deliveries(args: argparse.Namespace) -> None:
    """List all deliveries of the given files stored in Bronze."""
    deliveries = build_inventory(_create_lake(args), args.feed).filter(
        F.col("source_file").isin(args.files)
    )
    columns = "source_file", "delivery", "row_count", "bytes", "withdrawn"
    deliveries.select(*columns).orderBy(*columns).show(args.rows, truncate=False)


def roll_back_files(args: argparse.Namespace) -> None:
    """Roll back corrections to the given files in Silver and Gold. Bronze keeps all deliveries."""
    lake = _create_lake(args)
    requests = [(name, args.to_delivery) for name in args.files]
    files = lake.spark.createDataFrame(requests, "source_file string, delivery int")
    roll_back(lake, {args.feed: files}, _load_catalog(args)).show(
        len(requests), truncate=False
    )


def repair_lake(args: argparse.Namespace) -> None:
    """Restore Silver partitions that contain corrupt files from Bronze, then rebuild Gold."""
    corrupt_files = repair_silver(_create_lake(args), _load_catalog(args))
    if unrestored := [file for file in corrupt_files if not file.rows_restored]:
        raise NoDataError(
            f"{len(unrestored)} of {len(corrupt_files)} damaged files could not be restored."
        )
    log.info("Found and replaced %d damaged files.", len(corrupt_files))


def verify_history(args: argparse.Namespace) -> int:
    """Report Bronze history files whose rows no longer match what was ingested."""
    lake = _create_lake(args)
    if args.mend_from:
        restore_history(lake, Feeds.landed(lake.spark, args.mend_from))
    return _print_differences(verify.verify_history(lake), args.rows)


def verify_silver(args: argparse.Namespace) -> int:
    """Report files whose Silver rows do not match the rows derived from Bronze."""
    lake = _create_lake(args)
    report = verify.verify_silver(lake)
    if args.mend:
        if verify.mend_silver(lake, report):
            report = verify.verify_silver(lake)
        # Rebuild even if nothing needed repair: a previous run may have stopped before this step.
        rebuild_gold(lake, _load_catalog(args))
    return _print_differences(report, args.rows)


def verify_gold_air(args: argparse.Namespace) -> int:
    """Report city-days in the Gold air table that do not match Silver and the daily stream."""
    lake = _create_lake(args)
    report = verify.verify_gold_air(lake)
    if args.mend and verify.mend_gold_air(lake, report):
        report = verify.verify_gold_air(lake)
    return _print_differences(report, args.rows)


def compact_silver(args: argparse.Namespace) -> None:
    """Compact the small files that streaming jobs write to Silver. Stop those streams first."""
    lake = _create_lake(args)
    for table in (*lake.silver.values(), lake.air_other_days, lake.air_misfiled):
        log.info(
            "Compacted %d partitions of %s.",
            table.compact(args.file_mib << 20),
            table.path,
        )


def write_history(args: argparse.Namespace) -> None:
    """Build the change history of each bike station's name, network, town and location from Silver."""
    bikes.build_history(_create_lake(args))


def write_report(args: argparse.Namespace) -> None:
    """Build the source tables for a report's figures from Gold."""
    _REPORTS[args.name](_create_lake(args))


def run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in Bronze."""
    STREAMS[args.name](
        _create_lake(args), args.continuous, args.files_per_batch
    ).awaitTermination()


def run_query(args: argparse.Namespace) -> None:
    """Run a query over landed tables, and show or save its result."""
    result = QUERIES[args.name](_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _print_differences(report: DataFrame, rows: int) -> int:
    """Print the mismatches in ``report``. Return exit code 1 if there are any, otherwise 0."""
    differences = report.filter(F.col("status") != "equal")
    log.info("Differences found: %d.", count := differences.count())
    if count:
        differences.orderBy(report.columns).show(rows, truncate=False)
    return int(count > 0)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_lake(args: argparse.Namespace) -> Lake:
    return Lake(_session(), args.lake, args.weather_shards, args.live_hours)


def _load_catalog(args: argparse.Namespace) -> DataFrame | None:
    return read_station_catalog(_session(), args.catalog) if args.catalog else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citylake", description="Jobs of the city data lake."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    landed_help = "folder of landed Parquet tables"
    cross_help = (
        "the station catalog as CSV; without it, the cross table is not rebuilt"
    )

    def add_command(
        name: str, handler: Callable, needs_lake: bool = True, subparsers=commands
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the lake"
            )
            subparser.add_argument(
                "--weather-shards", type=int, default=Lake.weather_shards
            )
            subparser.add_argument("--live-hours", type=int, default=Lake.live_hours)
        return subparser

    subparser = add_command("download-weather", download_weather)
    subparser.add_argument(
        "--catalog", required=True, help="the station catalog as CSV"
    )
    subparser.add_argument(
        "--archive-url", required=True, help="serves <year>/<station>.csv"
    )
    subparser.add_argument("--year", type=int, default=datetime.now(timezone.utc).year)
    subparser.add_argument("--earlier-years", type=int, default=weather.LOOKBACK_YEARS)
    subparser.add_argument("--country", default=COUNTRY)
    subparser.add_argument("--connections", type=int, default=10)

    subparser = add_command("collect-bikes", collect_bikes)
    subparser.add_argument("--data", required=True, help=landed_help)
    subparser.add_argument("--country", default=COUNTRY)

    add_command("land-air", land_air).add_argument(
        "--data", required=True, help=landed_help
    )

    add_command("land-history", land_tables).add_argument(
        "--data", required=True, help=landed_help
    )

    subparser = add_command("refresh", refresh_lake)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=landed_help)
    source_group.add_argument(
        "--catalog", help="the station catalog as CSV; the feeds come from Bronze"
    )
    subparser.add_argument("--stage", choices=STAGES, help="run only this stage")
    subparser.add_argument(
        "--run-id", help="skip the stages that finished under this id"
    )
    subparser.add_argument(
        "--reload", action="store_true", help="take in all of Bronze again"
    )

    subparser = add_command("merge", merge_files)
    subparser.add_argument("feed", choices=schemas.FILE_TABLES)
    subparser.add_argument("--data", required=True, help=landed_help)

    subparser = add_command("deliveries", list_deliveries)
    subparser.add_argument("feed", choices=schemas.FILE_TABLES)
    subparser.add_argument("files", nargs="+", metavar="FILE")
    subparser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )

    subparser = add_command("rollback", roll_back_files)
    subparser.add_argument("feed", choices=schemas.FILE_TABLES)
    subparser.add_argument("files", nargs="+", metavar="FILE")
    subparser.add_argument(
        "--to-delivery", type=int, default=1, help="as shown by deliveries"
    )
    subparser.add_argument("--catalog", help=cross_help)

    add_command("repair", repair_lake).add_argument("--catalog", help=cross_help)

    verify_parser = commands.add_parser(
        "verify", help="Hold a layer against what it is made from."
    )
    layers = verify_parser.add_subparsers(required=True, metavar="LAYER")
    subparser = add_command("history", verify_history, subparsers=layers)
    subparser.add_argument(
        "--mend-from", help=f"take lost rows back from this {landed_help}"
    )
    subparser = add_command("silver", verify_silver, subparsers=layers)
    subparser.add_argument(
        "--mend", action="store_true", help="reload those files, rebuild Gold"
    )
    subparser.add_argument("--catalog", help=cross_help)
    subparser = add_command("gold-air", verify_gold_air, subparsers=layers)
    subparser.add_argument(
        "--mend", action="store_true", help="recompute those city-days"
    )
    for subparser in layers.choices.values():
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to show"
        )

    subparser = add_command("compact", compact_silver)
    subparser.add_argument("--file-mib", type=int, default=COMPACT_FILE_BYTES >> 20)

    add_command("station-history", write_history)

    add_command("report", write_report).add_argument("name", choices=_REPORTS)

    subparser = add_command("stream", run_stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--continuous", action="store_true", help="poll every minute, for good"
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command("query", run_query, needs_lake=False)
    subparser.add_argument("name", choices=QUERIES, metavar="NAME")
    subparser.add_argument("--data", required=True, help=landed_help)
    subparser.add_argument("--output", help="a new folder for the result as Parquet")
    subparser.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("queries", list_queries, needs_lake=False)
    return parser
