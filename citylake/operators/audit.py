"""Audit metrics for cleaning outcomes, reconciliation and per-layer data coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.numbers import SCALE_TENTHS, decimal_sum, to_fixed_point
from citylake.operators.frames import explode_variants, union_with_labels


def file_outcomes(parsed_files: DataFrame, cleaned_rows: DataFrame) -> DataFrame:
    """Return each file's ``rows_kept`` and ``status`` (ignored, error, empty or cleaned)."""
    row_counts = cleaned_rows.groupBy("source_file").agg(
        F.count("*").alias("rows_kept")
    )
    default_status = F.when(F.isnull("rows_kept"), "empty").otherwise("cleaned")
    return (
        parsed_files.select("source_file", "problem")
        .join(row_counts, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("problem", default_status).alias("status"),
            F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
        )
    )


def count_by_status(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count files by ``status`` and any additional ``by`` columns."""
    return files.groupBy(*by, "status").agg(F.count("*").alias("file_count"))


def with_origin(
    files: DataFrame, history: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add ``origin``: ``landed`` (history), ``new`` (delivery) or ``redelivered`` (both)."""
    flag_dfs = [
        table.select("source_file", F.lit(True).alias(flag)).distinct()
        for flag, table in {"_is_old": history, "_is_delivered": deliveries}.items()
    ]
    origin = (
        F.when(F.isnull("_is_delivered"), "landed")
        .when(F.isnull("_is_old"), "new")
        .otherwise("redelivered")
    )
    flagged_df = files.join(flag_dfs[0], "source_file", "left").join(
        flag_dfs[1], "source_file", "left"
    )
    return flagged_df.select(
        "source_file", origin.alias("origin"), *files.drop("source_file").columns
    )


def control_totals(
    feed: str, silver: DataFrame, by: Column | str = "source_file"
) -> DataFrame:
    """Compute ``row_count`` and exact ``value_sum`` of a feed's main measure for reconciliation."""
    sums_by_feed = {
        "weather": F.sum(to_fixed_point("temperature", SCALE_TENTHS)) / SCALE_TENTHS,
        "bikes": F.sum(F.col("bikes_available").cast("decimal(19, 0)")),
        "air": decimal_sum(F.col("value")),
    }
    aggs = F.count("*").alias("row_count"), sums_by_feed[feed].cast("double").alias(
        "value_sum"
    )
    return silver.groupBy(by).agg(*aggs)


def document_sizes(documents: DataFrame) -> DataFrame:
    """Count the sites, sensors and non-null values in each air document."""
    sites = F.coalesce("results", F.array())
    sensors = F.flatten(
        F.array_compact(F.transform(sites, lambda site: site["sensors"]))
    )
    values = F.filter(sensors, lambda sensor: F.isnotnull(sensor["value"]))
    arrays = {"site_count": sites, "sensor_count": sensors, "value_count": values}
    sizes = [
        F.size(elements).cast("bigint").alias(name) for name, elements in arrays.items()
    ]
    return documents.select("source_file", "bronze_date", *sizes)


def count_row_outcomes(validated_df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Count rows by ``outcome``: a rejection reason, ``repeated`` or ``kept``.

    Among valid rows with the same file and ``dedup_keys``, one counts as ``kept`` and its
    duplicates as ``repeated``.
    """
    totals = (
        validated_df.groupBy("rejection", "source_file", *dedup_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy("rejection")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("readings"))
    )
    kept_count = F.when(F.isnull("rejection"), F.col("readings")).otherwise(0)
    outcomes = [
        {"outcome": "kept", "row_count": kept_count},
        {
            "outcome": F.coalesce("rejection", F.lit("repeated")),
            "row_count": F.col("rows") - kept_count,
        },
    ]
    return totals.select(explode_variants(outcomes)).filter(F.col("row_count") > 0)


def outcome_shares(outcomes_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union the row outcomes of several feeds and add each one's ``share`` of its feed's rows."""
    feed_total = F.sum("row_count").over(Window.partitionBy("feed"))
    return union_with_labels("feed", outcomes_by_feed).withColumn(
        "share", F.col("row_count") / feed_total
    )


def city_coverage(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the record count, day count and date range of each city in each layer.

    Each layer must have ``city`` and ``date`` columns. An optional ``records`` column gives the
    number of records that a pre-aggregated row represents.
    """
    combined_df = union_with_labels("layer", layers)
    records_per_row = (
        F.coalesce("records", F.lit(1))
        if "records" in combined_df.columns
        else F.lit(1)
    )
    return (
        combined_df.groupBy("layer", "city")
        .agg(
            F.sum(records_per_row).alias("record_count"),
            F.count_distinct("date").alias("day_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("cities_in_layer", F.count("*").over(Window.partitionBy("layer")))
    )
