"""Track station names and locations as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citylake.functions.times import utc_date
from citylake.operators.bikes.series import deduplicate_readings

TRACKED_COLUMNS = ("station_name", "reseau", "ville", "latitude", "longitude")


def station_history(bikes: DataFrame) -> DataFrame:
    """Return one station version per run of consecutive readings with equal ``TRACKED_COLUMNS``.

    Nulls do not count as changes: they are forward-filled, and leading nulls are backfilled.
    A version is valid from its first reading until the next version; the current one has a null
    ``valid_to``. Runs are collapsed within each day first, so the per-station sort handles only
    those runs rather than every reading.
    """
    readings = deduplicate_readings(bikes).select(
        "station_id",
        utc_date("timestamp").alias("date"),
        *TRACKED_COLUMNS,
        F.col("timestamp").alias("valid_from"),
        F.lit(1).alias("readings"),
    )
    daily_versions = _assign_versions(
        _forward_fill(readings, "station_id", "date"), "station_id", "date"
    )

    full_window = _valid_from_window("station_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    backfilled = {
        name: F.coalesce(name, F.first(name, True).over(full_window))
        for name in TRACKED_COLUMNS
    }
    versions = _assign_versions(
        _forward_fill(daily_versions, "station_id").withColumns(backfilled),
        "station_id",
    )
    return versions.withColumn(
        "valid_to", F.lead("valid_from").over(_valid_from_window("station_id"))
    )


def _valid_from_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("valid_from")


def _forward_fill(df: DataFrame, *keys: str) -> DataFrame:
    window = _valid_from_window(*keys)
    return df.withColumns(
        {name: F.last(name, True).over(window) for name in TRACKED_COLUMNS}
    )


def _assign_versions(df: DataFrame, *keys: str) -> DataFrame:
    attributes = F.struct(*TRACKED_COLUMNS)
    return (
        df.withColumn(
            "opens",
            ~attributes.eqNullSafe(F.lag(attributes).over(_valid_from_window(*keys))),
        )
        .withColumn(
            "version_no",
            F.count_if("opens").over(_valid_from_window(*keys)).cast("int"),
        )
        .groupBy(*keys, "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"), F.sum("readings").alias("readings")
        )
    )
