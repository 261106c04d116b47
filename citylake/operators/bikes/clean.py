"""Validate and deduplicate raw station rows for the Silver bike table, and compute fill rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions.numbers import SCALE_THOUSANDTHS, finite_or_null
from citylake.functions.times import parse_poll_time, utc_date
from citylake.operators.dedup import DedupScope, drop_duplicate_readings
from citylake.operators.frames import with_columns_no_pushdown

FILL_RATE_COLUMN = "taux_utilisation"
EMPTY, FULL, NORMAL = "empty", "full", "normal"

# Fill-rate thresholds for classifying a station as nearly empty or nearly full.
EMPTY_THRESHOLD = 0.10
FULL_THRESHOLD = 0.90

READING_IDENTITY = ("station_id", "timestamp")
FILE_ORDER_COLUMNS = ("source_file", "row_no")

_COUNT_COLUMNS = ("bikes_available", "free_slots")


def check_bikes(rows: DataFrame) -> DataFrame:
    """Parse the counts and timestamp, and add ``total_docks`` and ``rejection`` (null if valid).

    A single missing count defaults to zero. An unparseable timestamp becomes null and does not
    cause the row to be rejected.
    """
    counts = {name: finite_or_null(name).try_cast("bigint") for name in _COUNT_COLUMNS}
    filled_counts = {
        name: F.coalesce(count, F.lit(0)) for name, count in counts.items()
    }
    total_docks = F.try_add(*filled_counts.values())
    rejection = (
        F.when(
            F.isnull(finite_or_null("latitude"))
            | F.isnull(finite_or_null("longitude")),
            "no_position",
        )
        .when(F.isnull(F.coalesce(*counts.values())), "no_counts")
        .when(F.coalesce(total_docks, F.lit(0)) <= 0, "no_docks")
    )
    validated_df = rows.withColumns(
        {**filled_counts, "total_docks": total_docks, "rejection": rejection}
    )
    return with_columns_no_pushdown(
        validated_df, timestamp=parse_poll_time(F.col("timestamp"))
    )


def filter_valid_bikes(rows: DataFrame) -> DataFrame:
    """Return parsed rows that have coordinates and at least one dock, including duplicates."""
    valid_df = check_bikes(rows).filter(F.isnull("rejection"))
    return valid_df.select(schemas.column_names(schemas.SILVER_BIKES))


def clean_bikes(
    rows: DataFrame, scope: DedupScope = "file", lot: Column | None = None
) -> DataFrame:
    """Return valid rows, keeping the first per station and timestamp. Strings are left unchanged.

    ``lot`` is the partition key (by default, station and day): rows that share it are processed in
    one task. It must depend only on a row's file, station and timestamp.
    """
    lot = station_day_partition_key() if lot is None else lot
    return drop_duplicate_readings(
        filter_valid_bikes(rows), READING_IDENTITY, ["row_no"], scope, lot
    )


def station_day_partition_key() -> Column:
    """Return a hash of the station ID and UTC date, or null if either is missing."""
    has_key = F.isnotnull("station_id") & F.isnotnull("timestamp")
    return F.when(has_key, F.hash("station_id", utc_date("timestamp")))


def with_fill_rate(
    bikes: DataFrame,
    empty_below: float = EMPTY_THRESHOLD,
    full_above: float = FULL_THRESHOLD,
) -> DataFrame:
    """Add the fill rate ``taux_utilisation`` (bikes / docks) and the resulting station ``state``.

    The rate is rounded half to even, to three decimal places, before the thresholds are applied.
    """
    scaled_rate = F.rint(
        F.col("bikes_available") * float(SCALE_THOUSANDTHS) / F.col("total_docks")
    )
    state = (
        F.when(F.col(FILL_RATE_COLUMN) < empty_below, EMPTY)
        .when(F.col(FILL_RATE_COLUMN) > full_above, FULL)
        .otherwise(NORMAL)
    )
    return bikes.withColumn(
        FILL_RATE_COLUMN, scaled_rate / SCALE_THOUSANDTHS
    ).withColumn("state", state)
