"""Resampling of irregular readings onto a regular time grid."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.numbers import to_fixed_point
from citylake.functions.times import MICROS_PER_SECOND, period_start, explode_periods
from citylake.operators.frames import filter_not_null

# Time bucket length as a multiple of the maximum gap; large enough that few readings are replicated.
_GAPS_PER_SLOT = 28


def resample_to_grid(
    readings_df: DataFrame,
    key: str,
    scales: Mapping[str, int],
    tiebreak_column: str,
    step_seconds: int,
    max_gap_seconds: int,
) -> DataFrame:
    """Resample each ``key``'s measures, emitting every ``grid_time`` where any measure has a value.

    ``scales`` maps each measure to its fixed-point scale: values are multiples of ``1 / scale``. A
    reading exactly on the grid is used as is. Otherwise the value is linearly interpolated between
    the previous and next readings, if they are at most ``max_gap_seconds`` apart.
    ``interpolated_count`` is the number of interpolated measures in the row. Among readings with
    the same timestamp, the one with the lowest ``tiebreak_column`` is used.

    To avoid sorting a key's full history, readings are partitioned into time buckets and replicated
    to any adjacent bucket that may need them for interpolation. This takes a single shuffle.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    bucket_micros = _GAPS_PER_SLOT * max(max_gap_micros, step_micros)
    time_micros = F.col("at")

    def pick_reading(name: str) -> Column:
        fields = F.struct(
            tiebreak_column,
            to_fixed_point(name, scales[name]).cast("double").alias("units"),
            time_micros,
        )
        return (
            F.min(F.when(F.isnotnull(name), fields))
            .dropFields(tiebreak_column)
            .alias(name)
        )

    samples_df = (
        filter_not_null(readings_df, key, "timestamp")
        .select(key, tiebreak_column, F.unix_micros("timestamp").alias("at"), *scales)
        .withColumn(
            "slot",
            explode_periods(
                time_micros - max_gap_micros,
                time_micros + max_gap_micros,
                bucket_micros,
            ),
        )
        .repartition(key, "slot")
        .groupBy(key, "slot", "at")
        .agg(*map(pick_reading, scales))
    )

    # Each sample generates the grid times from its own timestamp up to the next sample.
    time_window = Window.partitionBy(key, "slot").orderBy("at")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    next_non_null = {name: F.expr(f"lead({name}) IGNORE NULLS") for name in scales}
    intervals_df = samples_df.select(
        key,
        period_start(
            F.greatest(time_micros, "slot") + (step_micros - 1), step_micros
        ).alias("first"),
        F.least(
            F.lead(time_micros).over(time_window) - 1,
            time_micros + max_gap_micros,
            F.col("slot") + (bucket_micros - 1),
        ).alias("last"),
        *[
            F.last(name, ignorenulls=True).over(running_window).alias(f"before_{name}")
            for name in scales
        ],
        *[
            next_non_null[name].over(time_window).alias(f"after_{name}")
            for name in scales
        ],
    )
    interpolated_flags = [
        F.isnotnull(name) & (F.col(f"before_{name}.at") < time_micros)
        for name in scales
    ]
    return (
        intervals_df.filter("first <= last")
        .withColumn("at", explode_periods(F.col("first"), F.col("last"), step_micros))
        .withColumns(
            {
                name: _interpolate_at(time_micros, name, scale, max_gap_micros)
                for name, scale in scales.items()
            }
        )
        .dropna(how="all", subset=list(scales))
        .select(
            key,
            F.timestamp_micros(time_micros).alias("grid_time"),
            *scales,
            sum(flag.cast("int") for flag in interpolated_flags).alias(
                "interpolated_count"
            ),
        )
    )


def _interpolate_at(
    time_micros: Column, measure: str, scale: int, max_gap_micros: int
) -> Column:
    """Linearly interpolate ``measure`` at ``time_micros``.

    Fixed-point values are weighted first and divided once, so a zero crossing is exactly zero.
    """
    before = F.col(f"before_{measure}")
    after = F.col(f"after_{measure}")
    gap_micros = after["at"] - before["at"]
    weighted_sum = before["units"] * (after["at"] - time_micros) + after["units"] * (
        time_micros - before["at"]
    )
    exact_match = F.when(before["at"] == time_micros, before["units"] / scale)
    return exact_match.when(
        gap_micros <= max_gap_micros, weighted_sum / (gap_micros * scale)
    )
