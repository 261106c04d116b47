"""Default cities, pollutants and thresholds used by the jobs."""

from collections.abc import Mapping
from typing import NamedTuple


class City(NamedTuple):
    """A lower-case city name and the coordinates of its centre in degrees."""

    name: str
    latitude: float
    longitude: float


# City centres. Ties between equally good matches go to the city listed first.
CITIES = (
    City("paris", 48.8566, 2.3522),
    City("lyon", 45.7640, 4.8357),
    City("marseille", 43.2965, 5.3698),
    City("toulouse", 43.6047, 1.4442),
    City("bordeaux", 44.8378, -0.5792),
    City("lille", 50.6292, 3.0573),
)
CITY_RADIUS_KM = 30.0
UNKNOWN_CITY = "unknown"
COUNTRY = "FR"

# Pollutant codes in matching order, with their display labels.
POLLUTANT_LABELS = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "no2": "NO2",
    "o3": "O3",
    "co": "CO",
}
POLLUTANTS = tuple(POLLUTANT_LABELS)

Thresholds = Mapping[str, float]

# Daily means in µg/m³ above which a day is a pollution episode.
EPISODE_THRESHOLDS = {"pm25": 15, "pm10": 45, "no2": 25}

# Daily means in µg/m³ that score 100 on the air-quality index.
INDEX_THRESHOLDS = {"pm25": 15, "pm10": 45, "no2": 25, "o3": 100, "co": 4000}
