"""Flatten, validate and deduplicate air-quality documents for the Silver air table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.domain import CITIES, POLLUTANT_LABELS, POLLUTANTS, UNKNOWN_CITY, City
from citylake.functions.numbers import finite_or_null, parse_number
from citylake.functions.times import DAY, parse_iso_time
from citylake.operators.cities import assign_city
from citylake.operators.dedup import DedupScope, drop_duplicate_readings
from citylake.operators.frames import with_columns_no_pushdown

READING_KEY = ("timestamp", "sensor_id", "pollutant")


@dataclass(frozen=True)
class AirValidationRules:
    """Validation rules for air-quality readings.

    Pollutant and city names are matched by substring by default, so ``co2`` matches ``co``.
    Set ``exact_names`` to require a full match. Units are never converted.
    """

    cities: Sequence[City] = CITIES
    lowest_value: float = 0
    highest_value: float = 1000
    exact_names: bool = False


DEFAULT_RULES = AirValidationRules()


def locate_sites(
    documents: DataFrame, rules: AirValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Explode documents into one row per site, with coordinates, ``city`` and ``distance_km``.

    Cities are assigned before sensors are exploded, so the lookup runs once per site.
    """
    sites = documents.select(
        "*", F.posexplode("results").alias("site_no", "site")
    ).select(
        "source_file",
        "bronze_date",
        "site_no",
        "site.*",
        finite_or_null("site.location.coordinates.latitude").alias("latitude"),
        finite_or_null("site.location.coordinates.longitude").alias("longitude"),
    )
    return assign_city(sites, "location.locality", rules.cities, rules.exact_names)


def match_site_cities(
    documents: DataFrame, rules: AirValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's ``city`` and match method (``matched_by``) without reading sensor data."""
    locations = F.arrays_zip(F.col("results.location").alias("location"))
    matched_by = (
        F.when(F.isnotnull("distance_km"), "distance")
        .when(F.col("city") != UNKNOWN_CITY, "locality")
        .otherwise("none")
    )
    return locate_sites(documents.withColumn("results", locations), rules).select(
        "source_file",
        "site_no",
        F.col("location.id").alias("location_id"),
        "city",
        matched_by.alias("matched_by"),
        "distance_km",
    )


def flatten_sensors(sites: DataFrame) -> DataFrame:
    """Explode sites into one row per sensor, leaving name, unit, value and time as strings."""
    return (
        sites.select("*", F.posexplode("sensors").alias("sensor_no", "sensor"))
        .withColumns(
            {
                "sensor_id": F.col("sensor.id"),
                "parameter": F.col("sensor.parameter.name"),
                "unit": F.coalesce("sensor.parameter.units", F.lit("")),
                "value": F.col("sensor.value"),
                "datetime": F.col("sensor.datetime"),
            }
        )
        .drop("sensors", "sensor")
    )


def normalize_pollutants(
    readings: DataFrame, rules: AirValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Add the first ``pollutant`` code found in the parameter name, ignoring case and dots."""
    name = F.col("_name")
    if rules.exact_names:
        normalized_name = F.trim(F.lower("parameter"))
        conditions = {
            code: name.isin(code, label.lower())
            for code, label in POLLUTANT_LABELS.items()
        }
    else:
        normalized_name = F.replace(F.lower("parameter"), F.lit("."))
        conditions = {code: name.contains(code) for code in POLLUTANTS}
    pollutant = F.coalesce(
        *[F.when(condition, code) for code, condition in conditions.items()]
    )
    return (
        with_columns_no_pushdown(readings, _name=normalized_name)
        .withColumn("pollutant", pollutant)
        .drop("_name")
    )


def validate_measurements(
    readings: DataFrame, rules: AirValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``value``, and add ``timestamp`` in whole UTC seconds and a validation ``status``.

    A missing or unparseable time defaults to midnight on the document's ``bronze_date``.
    """
    epoch_seconds = F.coalesce(
        F.unix_seconds(parse_iso_time(F.col("datetime"))),
        F.unix_date("bronze_date").cast("bigint") * DAY,
    )
    status = (
        F.when(F.isnull("pollutant"), "no_pollutant")
        .when(F.isnull("value"), "no_value")
        .when(F.col("value").between(rules.lowest_value, rules.highest_value), "valid")
        .otherwise("out_of_range")
    )
    parsed_df = with_columns_no_pushdown(
        readings,
        value=parse_number(F.col("value")),
        timestamp=F.timestamp_seconds(epoch_seconds),
    )
    return parsed_df.withColumn("status", status)


def check_air(
    documents: DataFrame, rules: AirValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return all parsed readings with their city and ``rejection`` reason (null if valid)."""
    readings = flatten_sensors(locate_sites(documents, rules))
    validated_df = validate_measurements(normalize_pollutants(readings, rules), rules)
    rejection = F.when(F.col("city") == UNKNOWN_CITY, "no_city").otherwise(
        F.nullif("status", F.lit("valid"))
    )
    return validated_df.withColumn("rejection", rejection)


def clean_air(
    documents: DataFrame,
    rules: AirValidationRules = DEFAULT_RULES,
    scope: DedupScope = "file",
    partition_key: Column | None = None,
) -> DataFrame:
    """Return valid readings in known cities, keeping the first per sensor, pollutant and timestamp.

    Readings with the same ``partition_key`` (by default, the source file) are processed in one
    task. The key must depend only on a reading's file, sensor, pollutant and timestamp.
    """
    valid_df = check_air(documents, rules).filter(F.isnull("rejection"))
    deduplicated_df = drop_duplicate_readings(
        valid_df, READING_KEY, ["site_no", "sensor_no"], scope, partition_key
    )
    return deduplicated_df.select(schemas.column_names(schemas.SILVER_AIR))
