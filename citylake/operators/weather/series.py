"""Resample irregular weather readings into an hourly time series per station."""

from pyspark.sql import DataFrame

from citylake.functions.numbers import SCALE_TENTHS
from citylake.functions.times import HOUR
from citylake.operators.resample import resample_to_grid

MAX_GAP_HOURS = 6

# Continuous measures that can be interpolated, with their fixed-point scale factors.
_SCALES = {
    "temperature": SCALE_TENTHS,
    "wind_speed": SCALE_TENTHS,
    "pressure": SCALE_TENTHS,
    "visibility": 1,
}


def resample_hourly(
    weather: DataFrame, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Resample each station's temperature, wind speed, pressure and visibility to whole UTC hours.

    Each measure is interpolated independently between readings at most ``max_gap_hours`` apart.
    Values are never extrapolated or imputed from other stations, and hours with no values are
    omitted. Duplicate timestamps are resolved in favor of the file whose name sorts first.
    """
    max_gap = round(max_gap_hours * HOUR)
    resampled = resample_to_grid(
        weather, "station_id", _SCALES, "source_file", HOUR, max_gap
    )
    return resampled.withColumnRenamed("grid_time", "hour_start")
