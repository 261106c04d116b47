"""Outage detection for stations and sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.times import DAY, floor_time
from citylake.operators.frames import filter_not_null
from citylake.sources.paths import stored


def detect_outages(readings_df: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Find reporting gaps longer than ``max_gap_seconds`` for each ``feed`` and ``source_id``.

    An ongoing outage is measured up to the feed's latest timestamp, not to wall-clock time.
    Readings are bucketed by ``max_gap_seconds``. No outage fits inside one bucket, so only each
    bucket's first and last timestamps are sorted, regardless of how often a source reports.
    """
    time_buckets_df = stored(
        filter_not_null(readings_df, "source_id", "timestamp")
        .groupBy(
            "feed", "source_id", floor_time("timestamp", max_gap_seconds).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    feed_latest_df = stored(
        time_buckets_df.groupBy("feed").agg(F.max("last_seen").alias("latest"))
    )
    time_window = Window.partitionBy("feed", "source_id").orderBy("slot")
    gap_micros = F.unix_micros(F.coalesce("resumed_at", "latest")) - F.unix_micros(
        "last_seen"
    )
    return (
        time_buckets_df.withColumn("resumed_at", F.lead("first_seen").over(time_window))
        .join(feed_latest_df, "feed")
        .withColumn("micros", gap_micros)
        .filter(F.col("micros") > max_gap_seconds * 1_000_000)
        .withColumn("silent_seconds", F.expr("micros DIV 1000000"))
        .select("feed", "source_id", "last_seen", "resumed_at", "silent_seconds")
    )
