"""Fill rate forecasting and clustering for bike stations."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.numbers import (
    SCALE_THOUSANDTHS,
    to_fixed_point,
    fixed_point_mean,
)
from citylake.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    utc_date,
    utc_hour,
)
from citylake.models.learning import clip, split_by_time
from citylake.operators.bikes.clean import FILL_RATE_COLUMN
from citylake.operators.cities import assign_nearest_city
from citylake.operators.frames import filter_not_null
from citylake.runtime import materialize, run_concurrently
from citylake.sources.paths import stored

# Shrinkage strength: the number of observations at which a station's mean and the zero prior have
# equal weight.
_PRIOR_WEIGHT = 3


def predict_fill_rate(
    readings: DataFrame, daily_weather: DataFrame, start: date
) -> DataFrame:
    """Return each station's actual and predicted hourly mean fill rate from ``start`` onwards.

    A single linear model for all stations predicts the change from the previous hour. Its features
    are the recent level and trend, the station's historical means for that hour, and interactions
    with rain and temperature. New stations have no history and rely on the remaining features.
    """
    day = utc_date("hour_start")
    change = F.col("actual") - F.col("previous")
    history_cols = "hour_change", "hour_level", "slot_change", "slot_level"
    measures = {"change": change, "level": F.col("actual") - 0.5}
    pairs = _with_historical_means(
        stored(_pair_consecutive_hours(readings)), measures, day < start
    )
    examples = assign_nearest_city(pairs.withColumn("date", day)).join(
        daily_weather.select("city", "date", "is_rainy", "avg_temperature"),
        ["city", "date"],
        "left",
    )
    is_rainy = F.coalesce("is_rainy", F.lit(False)).cast("int")
    centered_temperature = clip(
        F.coalesce(F.col("avg_temperature") - 15, F.lit(0)), -20, 20
    )
    features = [
        *map(F.col, ["previous", "closing_lead", "trend", *history_cols]),
        F.col("slot_change") * is_rainy,
        F.col("slot_change") * centered_temperature,
    ]
    passthrough_cols = "station_id", "hour_start", "previous", "actual"
    train_df, test_df = split_by_time(examples, passthrough_cols, features, day, start)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(regParam=1e-6, solver="normal")
        scored_df = estimator.fit(
            train_df.select("features", change.alias("label"))
        ).transform(test_df)
    predicted = clip(F.col("previous") + F.col("prediction"), 0, 1)
    return scored_df.select(*passthrough_cols, predicted.alias("predicted"))


def cluster_stations(
    readings: DataFrame, n_clusters: int = 4, n_restarts: int = 5
) -> DataFrame:
    """Cluster stations by their mean fill rate for each hour of the day, using k-means.

    Hours without readings are imputed with the station's overall mean. ``distance`` is the
    Euclidean distance from a station's profile to its cluster centroid. The lowest-cost model out
    of ``n_restarts`` seeded runs is used.
    """
    profiles = materialize(_build_daily_profiles(readings))
    if profiles.select("profile").distinct().limit(2).count() < 2:
        default_columns = {"cluster": F.lit(0), "distance": F.lit(0.0)}
        return profiles.drop("profile").withColumns(default_columns)

    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
        for seed in range(n_restarts)
    ]
    models = run_concurrently(
        readings.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    centroid = F.array(*[F.avg(F.get("profile", hour)) for hour in range(24)]).alias(
        "centre"
    )
    centroids = clustered_df.groupBy("cluster").agg(centroid)
    deviations = F.zip_with("profile", "centre", lambda value, mean: value - mean)
    distance = F.aggregate(deviations, F.lit(0.0), F.hypot).alias("distance")
    return clustered_df.join(F.broadcast(centroids), "cluster").select(
        "station_id", "taux_moyen", "cluster", distance
    )


def _pair_consecutive_hours(readings: DataFrame) -> DataFrame:
    """Return the station-hours that have data for the preceding hour, with their lag features."""
    # The file name hash breaks ties deterministically. A single numeric key avoids a sort-based
    # aggregation.
    recency_key = F.unix_micros("timestamp") + F.pmod(
        F.xxhash64("source_file"), F.lit(1_000_000)
    )
    hourly_df = (
        filter_not_null(readings, "station_id", "timestamp")
        .groupBy("station_id", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            fixed_point_mean(FILL_RATE_COLUMN, SCALE_THOUSANDTHS).alias("actual"),
            *[
                F.max_by(name, recency_key).alias(name)
                for name in (FILL_RATE_COLUMN, "latitude", "longitude")
            ],
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_start")

    def lag_hours(name: str, hours_ago: int = 1) -> Column:
        elapsed = seconds_between(
            F.lag("hour_start", hours_ago).over(station_window), "hour_start"
        )
        return F.when(
            elapsed == hours_ago * HOUR, F.lag(name, hours_ago).over(station_window)
        )

    previous = lag_hours("actual")
    pairs = hourly_df.select(
        "station_id",
        "hour_start",
        "actual",
        previous.alias("previous"),
        (lag_hours(FILL_RATE_COLUMN) - previous).alias("closing_lead"),
        F.coalesce(previous - lag_hours("actual", 2), F.lit(0.0)).alias("trend"),
        lag_hours("latitude").alias("latitude"),
        lag_hours("longitude").alias("longitude"),
    )
    return filter_not_null(pairs, "previous")


def _with_historical_means(
    pairs: DataFrame, measures: dict[str, Column], is_train: Column
) -> DataFrame:
    """Add each station's leave-one-out historical mean of each measure, shrunk towards zero.

    ``hour_<measure>`` is grouped by hour of day, and ``slot_<measure>`` also by weekday or weekend.
    Totals are joined in because each window function would hold another sorted copy of all examples.
    """
    weight = is_train.cast("int")
    is_weekend = F.weekday(utc_date("hour_start")) >= 5
    contributions = {
        "weight": weight,
        **{name: value * weight for name, value in measures.items()},
    }
    keyed_df = pairs.withColumns(
        {"hour": utc_hour("hour_start"), "is_weekend": is_weekend}
    )
    slot_keys = ["station_id", "hour", "is_weekend"]
    hour_window = Window.partitionBy("station_id", "hour")
    totals = (
        keyed_df.groupBy(slot_keys)
        .agg(
            *[
                F.sum(value).alias(f"slot_{name}")
                for name, value in contributions.items()
            ]
        )
        .withColumns(
            {
                f"hour_{name}": F.sum(f"slot_{name}").over(hour_window)
                for name in contributions
            }
        )
    )

    def leave_one_out_mean(grain: str, name: str) -> Column:
        leave_one_out_sum = F.col(f"{grain}_{name}") - contributions[name]
        return leave_one_out_sum / (F.col(f"{grain}_weight") - weight + _PRIOR_WEIGHT)

    means = {
        f"{grain}_{name}": leave_one_out_mean(grain, name)
        for grain in ("hour", "slot")
        for name in measures
    }
    return (
        keyed_df.join(stored(totals), slot_keys)
        .withColumns(means)
        .select(*pairs.columns, *means)
    )


def _build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each station's overall mean fill rate and its ``profile`` of 24 hourly means."""
    hourly_df = (
        filter_not_null(readings, "station_id", "timestamp")
        .groupBy("station_id", utc_hour("timestamp").alias("hour"))
        .agg(
            F.sum(to_fixed_point(FILL_RATE_COLUMN, SCALE_THOUSANDTHS)).alias("total"),
            (F.count("*") * SCALE_THOUSANDTHS).alias("weight"),
        )
    )
    mean_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.col("total") / F.col("weight")))
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), "taux_moyen"),
    )
    return (
        hourly_df.groupBy("station_id")
        .agg(
            (F.sum("total") / F.sum("weight")).alias("taux_moyen"),
            mean_by_hour.alias("by_hour"),
        )
        .select("station_id", "taux_moyen", profile.alias("profile"))
    )
