"""Incremental cleaning of the weather files."""

from pyspark.sql.streaming import StreamingQuery

from citylake.plans import weather
from citylake.plans.lake import Lake
from citylake.streaming.sinks import start_bronze_load_stream


def stream_silver(
    lake: Lake, continuous: bool = False, files_per_batch: int | None = None
) -> StreamingQuery:
    """Clean new Bronze station-year files and load them into Silver, skipping invalid files."""
    files_df = lake.bronze_weather.stream(files_per_batch)
    return start_bronze_load_stream(
        lake, "weather_silver", files_df, weather.load_bronze, continuous
    )
