"""An as-of join that stays parallel on low-cardinality join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_start,
    explode_periods,
)


def asof_join(
    events: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    state_time_col: str,
    max_age_seconds: int,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Left-join each event to the latest state at or before its ``timestamp``.

    ``states`` must be unique on ``on`` and ``state_time_col``. States older than
    ``max_age_seconds`` do not match, and unmatched events get nulls.

    States are partitioned by key and day, sorted, and converted to non-overlapping validity
    intervals. Events are never sorted by key: they are equi-joined on key and time bucket, so each
    is compared only with the few intervals that overlap its bucket.
    """
    state_columns = [name for name in states.columns if name not in on]
    day_micros = DAY * MICROS_PER_SECOND
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    observed_at = F.unix_micros(state_time_col)
    expires_at = observed_at + max_age_seconds * MICROS_PER_SECOND
    superseded_at = F.lead(observed_at).over(
        Window.partitionBy(*on, "_day").orderBy(state_time_col)
    )
    valid_from = F.col("_first")
    valid_to = F.col("_last")
    intervals = (
        states.withColumn("_day", explode_periods(observed_at, expires_at, day_micros))
        .withColumn("_first", F.greatest(observed_at, "_day"))
        .withColumn(
            "_last",
            F.least(expires_at, superseded_at - 1, F.col("_day") + (day_micros - 1)),
        )
        .filter(valid_from <= valid_to)
        .withColumn("_slot", explode_periods(valid_from, valid_to, bucket_micros))
        .withColumnsRenamed({name: f"_{name}" for name in on})
    )
    event_time = F.unix_micros("timestamp")
    join_conditions = [
        *[F.col(name) == F.col(f"_{name}") for name in on],
        period_start(event_time, bucket_micros) == F.col("_slot"),
        event_time.between(valid_from, valid_to),
    ]
    return events.join(intervals, join_conditions, "left").select(
        *events.columns, *state_columns
    )
