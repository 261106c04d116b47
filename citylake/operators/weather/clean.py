"""Validation, decoding and deduplication of raw weather records for the Silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions.numbers import SCALE_TENTHS
from citylake.functions.text import extract_integer
from citylake.functions.times import parse_iso_time
from citylake.operators.dedup import DedupScope, drop_duplicate_readings
from citylake.operators.frames import with_columns_no_pushdown

# Maps each measure to its packed source field, its index in that field, its missing-value
# sentinel, and its scale factor (raw units per output unit).
PACKED_MEASURES = {
    "temperature": ("tmp", 0, 9999, SCALE_TENTHS),
    "wind_direction": ("wnd", 0, 999, 1),
    "wind_speed": ("wnd", 3, 9999, SCALE_TENTHS),
    "pressure": ("slp", 0, 99999, SCALE_TENTHS),
    "precipitation": ("aa1", 1, 9999, SCALE_TENTHS),
    "visibility": ("vis", 0, 999999, 1),
}

READING_KEYS = ("timestamp", "station_id")


def decode_weather(lines: DataFrame) -> DataFrame:
    """Decode the six measures into columns, in degrees Celsius, degrees, m/s, hPa, mm and metres.

    Malformed or missing values become null, and if either wind value is malformed, both become
    null. Quality codes are ignored and ranges are not validated.
    """
    raw_values = {
        name: extract_integer(spec[0], spec[1])
        for name, spec in PACKED_MEASURES.items()
    }
    is_wind_valid = F.isnotnull("wind_direction") & F.isnotnull("wind_speed")
    measures = {}
    for name, (field, _, sentinel, scale) in PACKED_MEASURES.items():
        value = F.nullif(name, F.lit(sentinel))
        if field == "wnd":
            value = F.when(is_wind_valid, value)
        measures[name] = value if scale == 1 else value / scale
    return lines.withColumns(raw_values).withColumns(measures)


def check_weather(lines: DataFrame) -> DataFrame:
    """Add ``station_id``, ``timestamp`` and a ``rejection`` reason, which is null for valid rows."""
    rejection_reason = F.when(
        F.isnull(F.nullif("station", F.lit(""))), "no_station"
    ).when(F.isnull("timestamp"), "bad_time")
    parsed_df = with_columns_no_pushdown(lines, timestamp=parse_iso_time(F.col("date")))
    return parsed_df.withColumns(
        {"station_id": F.col("station"), "rejection": rejection_reason}
    )


def clean_weather(lines: DataFrame, scope: DedupScope = "file") -> DataFrame:
    """Decode valid rows and deduplicate on station and timestamp, keeping the first occurrence."""
    valid_df = decode_weather(check_weather(lines).filter(F.isnull("rejection")))
    deduplicated_df = drop_duplicate_readings(valid_df, READING_KEYS, ["row_no"], scope)
    return deduplicated_df.select(schemas.column_names(schemas.SILVER_WEATHER))
