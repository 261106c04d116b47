"""Storage layout of the lake: table paths, schemas and partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citylake import schemas
from citylake.domain import City
from citylake.operators.air.clean import DEFAULT_RULES, AirValidationRules
from citylake.sources.bronze import BronzeFolder
from citylake.sources.history import History
from citylake.sources.paths import ScratchFolder
from citylake.sources.table import Table

# SQL expression that extracts the date from a file name, as a string.
SNAPSHOT_DAY = "regexp_substr(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

_CITY_PARTITIONED_TABLES = ("daily_aggregates", "merged_daily")


@dataclass(frozen=True)
class Lake:
    """The Bronze folders and the Silver and Gold tables under ``root``, a path or URI.

    Silver partitions are derived from a row's source file rather than its event time, so a
    redelivered file can be replaced without scanning the table.

    Two settings limit how much data an update rewrites: each year of weather is hashed by file name
    into ``weather_shards`` shards, and streaming tables are partitioned into periods of
    ``live_hours`` hours (1 to 24). Size both for partitions of at most a few gigabytes, and do not
    change them after the lake is created.
    """

    spark: SparkSession
    root: str
    weather_shards: int = 4
    live_hours: int = 1
    air_rules: AirValidationRules = DEFAULT_RULES

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create a temporary lake in the cluster's shared folder, deleted on application exit.

        Its streams process a single backlog and stop, so their tables are partitioned by day.
        """
        folder = ScratchFolder(spark)
        folder.remove_on_exit()
        return cls(spark, str(folder), live_hours=24)

    @property
    def cities(self) -> Sequence[City]:
        """The cities of the air feed, to which the other feeds are matched."""
        return self.air_rules.cities

    @property
    def bronze_weather(self) -> BronzeFolder:
        partition_expr = "regexp_extract(source_file, '^[0-9]{4}/', 0)"
        return BronzeFolder(self.spark, f"{self.root}/bronze/weather", partition_expr)

    @property
    def bronze_bikes(self) -> BronzeFolder:
        partition_expr = f"coalesce(concat('date=', {SNAPSHOT_DAY}, '/'), '')"
        return BronzeFolder(
            self.spark,
            f"{self.root}/bronze/bikes",
            partition_expr,
            names_hold_folder=False,
        )

    @property
    def bronze_air(self) -> BronzeFolder:
        partition_expr = "concat('date=', string(bronze_date), '/')"
        return BronzeFolder(self.spark, f"{self.root}/bronze/air", partition_expr)

    @property
    def bronze(self) -> dict[str, BronzeFolder]:
        """The Bronze folders by feed."""
        return {
            "weather": self.bronze_weather,
            "bikes": self.bronze_bikes,
            "air": self.bronze_air,
        }

    def bronze_history(self, feed: str) -> History:
        """Return a feed's raw history table. A file of the same name counts as a later delivery."""
        schema = schemas.LANDED[schemas.FEED_TABLES[feed]]
        cluster_columns = ["station_id"] if feed == "bikes" else []
        return History(
            self.spark, f"{self.root}/bronze/history/{feed}", schema, cluster_columns
        )

    def withdrawn_files(self, feed: str) -> Table:
        """Return the table of rolled-back Bronze versions, which are retained but never loaded."""
        return self.table(
            f"bronze/withdrawn/{feed}",
            "source_file string, name string, version int",
            partition_by=["shard"],
            derived={"shard": "pmod(xxhash64(source_file), 4)"},
        )

    @property
    def silver_weather(self) -> Table:
        return self.table(
            "silver/weather",
            schemas.SILVER_WEATHER,
            partition_by=["year", "shard"],
            derived={
                "year": "int(regexp_substr(source_file, '^[0-9]{4}(?=/)'))",
                "shard": f"pmod(xxhash64(source_file), {self.weather_shards})",
            },
            sort_by=["station_id", "timestamp", "source_file"],
        )

    @property
    def silver_bikes(self) -> Table:
        """Silver bike readings, sorted by station so station attributes compress well in shuffles."""
        return self.table(
            "silver/bikes",
            schemas.SILVER_BIKES,
            partition_by=["snapshot_date"],
            derived={"snapshot_date": SNAPSHOT_DAY},
            sort_by=["station_id", "source_file", "row_no"],
        )

    @property
    def silver_air(self) -> Table:
        return self.table(
            "silver/air",
            schemas.SILVER_AIR,
            partition_by=["city", "bronze_date"],
            sort_by=["source_file", "site_no", "sensor_no"],
        )

    @property
    def silver(self) -> dict[str, Table]:
        """The Silver tables by feed."""
        return {
            "weather": self.silver_weather,
            "bikes": self.silver_bikes,
            "air": self.silver_air,
        }

    @property
    def air_other_days(self) -> Table:
        """Index from ``date`` to other days' Silver air partitions that hold or held its readings."""
        schema = "city string, bronze_date date, date date"
        return self.table("index/air/other_days", schema, partition_by=["date"])

    @property
    def air_misfiled(self) -> Table:
        """Index from file-name date to the Silver air files partitioned under a different date."""
        schema = "source_file string, city string, bronze_date date, named_day date"
        return self.table("index/air/misfiled", schema, partition_by=["named_day"])

    @property
    def streamed_air_totals(self) -> Table:
        """Partial aggregates per city-day for each file processed by the daily air stream.

        Each row is stored in the ``day`` partition of its date. If the date in its file name
        differs, it is also stored in that partition, so it can be looked up by either date.
        """
        schema = """
            source_file string, city string, date date, pollutant string,
            total decimal(38, 18), readings bigint, day date"""
        layout = {"partition_by": ["day"], "sort_by": ["source_file"]}
        return self.table("live/air_file_totals", schema, **layout)

    @property
    def station_history(self) -> Table:
        return self.table("history/bike_stations", schemas.STATION_HISTORY)

    @property
    def daily_weather(self) -> Table:
        return self.table("daily/weather", schemas.WEATHER_DAILY)

    @property
    def daily_bikes(self) -> Table:
        return self.table("daily/bikes", schemas.BIKES_DAILY)

    def gold(self, name: str) -> Table:
        """Return the named ``schemas.GOLD`` table."""
        layout = (
            {"partition_by": ["city"], "sort_by": ["date"]}
            if name in _CITY_PARTITIONED_TABLES
            else {}
        )
        return self.table(f"gold/{name}", schemas.GOLD[name], **layout)

    def skipped_files(self, feed: str) -> Table:
        """Return the log of a feed's files that produced no rows, with one entry per occurrence."""
        return self.table(
            f"skipped/{feed}", "source_file string, status string, seen_at timestamp"
        )

    def loaded_files(self, feed: str) -> Table:
        """Return the table of a feed's Bronze files that have been loaded into Silver."""
        return self.table(f"loaded/{feed}", "name string, version int")

    def damaged_files(self, job: str) -> Table:
        """Return the log of corrupt Silver files encountered by a job, such as ``gold_air``."""
        return self.table(
            f"damaged/{job}", "file string, error string, seen_at timestamp"
        )

    @property
    def rollbacks(self) -> Table:
        """Audit log of the files requested for rollback and the outcome for each."""
        schema = """
            feed string, source_file string, delivery int, status string, reason string,
            seen_at timestamp"""
        return self.table("rollbacks", schema)

    def table(self, name: str, schema: str, **layout) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, **layout)

    def write_report(self, name: str, df: DataFrame) -> None:
        """Overwrite the table backing a report figure, preserving the row order of ``df``."""
        df.write.parquet(f"{self.root}/reports/{name}", "overwrite")

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/reports/{name}")
