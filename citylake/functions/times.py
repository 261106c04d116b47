"""Timestamp parsing and bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d"
_POLL_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d([-:])\d\d\1\d\dZ\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset (default UTC).

    Return null for any other input, including the partial forms that a plain cast would accept.
    """
    return (
        F.when(
            text.rlike(_ISO_DATETIME_PATTERN + r"Z?\z"),
            _to_utc_timestamp(F.substring(text, 1, 19)),
        )
        .when(
            text.rlike(_ISO_DATETIME_PATTERN + r"(\.\d+)?(Z|[+-]\d\d:\d\d)\z"),
            F.try_to_timestamp(text),
        )
        .when(
            text.rlike(_ISO_DATETIME_PATTERN + r"\.\d+\z"),
            F.try_to_timestamp(F.concat(text, F.lit("Z"))),
        )
    )


def parse_poll_time(text: Column) -> Column:
    """Read ``2025-01-16T10-05-07Z`` or ``2025-01-16T10:05:07Z``; anything else is null."""
    datetime_str = F.concat_ws(
        ":",
        F.substring(text, 1, 13),
        F.substring(text, 15, 2),
        F.substring(text, 18, 2),
    )
    return F.when(text.rlike(_POLL_TIME_PATTERN), _to_utc_timestamp(datetime_str))


def _to_utc_timestamp(datetime_str: Column) -> Column:
    """Parse a naive, second-precision timestamp as UTC, avoiding a per-row time zone lookup."""
    since_epoch = datetime_str.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return F.timestamp_seconds(since_epoch.cast("bigint"))


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its UTC period of length ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def period_start(micros: Column, period_micros: int) -> Column:
    """Like ``floor_time``, with the timestamp and period length in microseconds."""
    return micros - F.pmod(micros, F.lit(period_micros))


def explode_periods(start: Column, end: Column, period_micros: int) -> Column:
    """Explode a time range into the ``period_start`` of each period it overlaps."""
    bounds = period_start(start, period_micros), period_start(end, period_micros)
    return F.explode(F.sequence(*bounds, F.lit(period_micros)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return (F.pmod(F.unix_seconds(time), F.lit(DAY)) / HOUR).cast("int")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to ``time``."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)
