"""Streaming jobs that read from the lake's Bronze folders.

The Silver streams also ingest redelivered files. The others process only a file's first version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citylake.plans.lake import Lake
from citylake.sources import formats
from citylake.sources.bronze import with_bronze_date
from citylake.streaming import air, bikes, cyclists, weather


def air_documents(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Return a stream of the parseable air documents arriving in Bronze."""
    files_df = with_bronze_date(lake.bronze_air.stream(files_per_batch)).filter(
        "version = 1"
    )
    return formats.air_documents(formats.parse_air_files(files_df))


def bike_rows(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Return a stream of station rows from the parseable bike snapshots arriving in Bronze."""
    files_df = lake.bronze_bikes.stream(files_per_batch).filter("version = 1")
    return formats.bike_rows(formats.parse_bike_files(files_df))


def _bind_sources(
    job: Callable[..., StreamingQuery], *sources: Callable
) -> Callable[..., StreamingQuery]:
    def start(
        lake: Lake, continuous: bool = False, files_per_batch: int | None = None
    ) -> StreamingQuery:
        return job(
            lake, *[source(lake, files_per_batch) for source in sources], continuous
        )

    return start


STREAMS = {
    "weather_silver": weather.stream_silver,
    "bike_silver": bikes.stream_silver,
    "station_status": _bind_sources(bikes.stream_station_status, bike_rows),
    "town_windows": _bind_sources(bikes.stream_town_windows, bike_rows),
    "critical_alerts": _bind_sources(bikes.stream_critical_alerts, bike_rows),
    "air_silver": air.stream_files,
    "air_daily": _bind_sources(air.stream_daily, air_documents),
    "air_readings": _bind_sources(air.stream_distinct_readings, air_documents),
    "cyclist_alerts": _bind_sources(
        cyclists.stream_cyclist_alerts, air_documents, bike_rows
    ),
}
