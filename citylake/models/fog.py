"""Fog probability prediction from weather measurements other than visibility."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.times import utc_date, utc_hour
from citylake.models.learning import (
    clip,
    encode_cyclical,
    split_by_time,
    predict_probability,
)
from citylake.operators.frames import filter_not_null
from citylake.operators.weather.climate import CORRELATED_MEASURES, FOG_BELOW_M


def predict_fog(weather: DataFrame, start: date) -> DataFrame:
    """Return the fog label and predicted probability for complete readings from ``start`` onwards.

    The features reflect that fog forms in cold, still air under high pressure, mostly on winter
    nights. The model is trained on earlier readings. Visibility defines the label and is never used
    as a feature.
    """
    wind = clip("wind_speed", 0, 15)
    day = utc_date("timestamp")
    features = [
        clip("temperature", -15, 40),
        wind,
        F.log1p(wind),
        clip("pressure", 960, 1060),
        F.coalesce(F.col("precipitation") > 0, F.lit(False)),
        *encode_cyclical(utc_hour("timestamp"), 24),
        *encode_cyclical(F.dayofyear(day), 365.25),
    ]
    examples = filter_not_null(weather, *CORRELATED_MEASURES).withColumn(
        "actual", F.col("visibility") < FOG_BELOW_M
    )
    passthrough_cols = "source_file", "station_id", "timestamp", "actual"
    return predict_probability(
        *split_by_time(examples, passthrough_cols, features, day, start), penalty=1e-3
    )
