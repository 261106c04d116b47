"""Parsers and serializers for the feeds' file formats.

Each ``parse_*`` function takes one row per file, with ``source_file`` and ``content``, and adds a
``problem`` column: ``error``, ``ignored`` or null. A file with a non-null ``problem`` yields no
rows, even if it has valid records before the malformed part.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from citylake import schemas
from citylake.functions.arrays import let
from citylake.functions.text import (
    split_csv_fields,
    csv_value,
    has_open_quote,
    split_lines,
)
from citylake.operators.frames import with_columns_no_pushdown

# Columns read from weather CSV files. A file missing either of the first two yields no rows.
WEATHER_COLUMNS = ("station", "date", "tmp", "wnd", "slp", "aa1", "vis")

# Maps each station catalog column to its CSV header.
CATALOG_HEADERS = {
    "usaf": "USAF",
    "wban": "WBAN",
    "station_name": "STATION NAME",
    "ctry": "CTRY",
    "latitude": "LAT",
    "longitude": "LON",
}

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV, ignoring header case and padding. Codes are kept as strings."""
    raw = spark.read.csv(path, header=True, escape='"')
    raw = raw.toDF(*[header.strip().upper() for header in raw.columns])
    catalog = raw.select(
        [
            (
                F.col(header) if header in raw.columns else F.lit(None).cast("string")
            ).alias(name)
            for name, header in CATALOG_HEADERS.items()
        ]
    )
    return catalog.withColumns(
        {c: F.col(c).try_cast("double") for c in ("latitude", "longitude")}
    )


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Split CSV files into ``lines``. Null or blank content, or an unclosed quote, is an error."""
    content = F.col("content")
    is_readable = content.rlike(r"\S") & ~F.exists("lines", has_open_quote)
    return with_columns_no_pushdown(files, lines=split_lines(content)).select(
        "source_file",
        "lines",
        F.when(is_readable, None).otherwise("error").alias("problem"),
    )


def weather_lines(parsed: DataFrame) -> DataFrame:
    """Return one raw weather row per data line, resolving columns from each file's own header.

    Spark's CSV reader would apply one file's header to all files.
    """
    headers = F.transform(
        split_csv_fields(F.get("lines", 0)),
        lambda field: F.lower(F.trim(csv_value(F.trim(field)))),
    )
    column_positions = F.array(
        *[F.array_position("headings", name) for name in WEATHER_COLUMNS]
    )
    files = with_columns_no_pushdown(
        parsed.filter(F.isnull("problem")), headings=headers
    ).filter(
        F.array_contains("headings", "station") & F.array_contains("headings", "date")
    )
    lines = (
        with_columns_no_pushdown(files, places=column_positions.cast("array<int>"))
        .select("source_file", "places", F.posexplode("lines").alias("line_no", "line"))
        .filter(F.col("line_no") > 0)
        .withColumn("fields", split_csv_fields(F.col("line")))
    )
    values = {
        name: csv_value(F.get("fields", F.get("places", index) - 1))
        for index, name in enumerate(WEATHER_COLUMNS)
    }
    row_no = (F.col("line_no") - 1).cast("bigint").alias("row_no")
    return with_columns_no_pushdown(lines, **values).select(
        "source_file", row_no, *WEATHER_COLUMNS
    )


def parse_bike_files(files: DataFrame) -> DataFrame:
    """Parse snapshots into ``stations``. Anything but a single valid JSON array is an error."""
    return _with_parsed_json(
        files, "[", f"array<struct<{schemas.BIKE_SNAPSHOT_ROW}>>"
    ).select(
        "source_file",
        F.col("document").alias("stations"),
        _json_error_status().alias("problem"),
    )


def bike_rows(parsed: DataFrame) -> DataFrame:
    """Explode each snapshot into one raw bike row per station."""
    return parsed.select(
        "source_file", F.posexplode("stations").alias("row_no", "station")
    ).select("source_file", F.col("row_no").cast("bigint"), "station.*")


def format_bike_rows(stations: DataFrame) -> DataFrame:
    """Add each station's JSON as ``content`` and its snapshot file name as ``source_file``."""
    fields = F.struct(*schemas.column_names(schemas.BIKE_SNAPSHOT_ROW))
    name = F.concat(F.lit("snapshot_"), "timestamp", F.lit(".json"))
    return stations.withColumns(
        {"source_file": name, "content": F.to_json(fields, _KEEP_NULLS_OPTIONS)}
    )


def parse_air_files(files: DataFrame) -> DataFrame:
    """Parse air quality documents into ``results``.

    Files not named ``*.json`` are ignored. Anything but a single valid JSON object is an error.
    """
    problem = F.when(
        F.col("source_file").endswith(".json"), _json_error_status()
    ).otherwise("ignored")
    return _with_parsed_json(files, "{", f"struct<{schemas.AIR_DOCUMENT}>").select(
        "source_file", "bronze_date", "document.results", problem.alias("problem")
    )


def air_documents(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed documents."""
    return parsed.filter(F.isnull("problem")).drop("problem")


def format_air_documents(documents: DataFrame) -> DataFrame:
    """Serialize each document to JSON in a ``content`` column."""
    return documents.withColumn(
        "content", F.to_json(F.struct("results"), _KEEP_NULLS_OPTIONS)
    )


def _with_parsed_json(files: DataFrame, opening_char: str, data_type: str) -> DataFrame:
    """Parse ``content`` into ``document`` if it is one JSON value starting with ``opening_char``.

    Spark's parsers ignore trailing content after the first value, so the content is wrapped in both
    an object and an array: only a single complete value is valid in both. On a type mismatch,
    ``from_json`` may also drop sibling fields, so those files are reparsed level by level, which
    nulls only the mismatched field.
    """
    envelope = F.concat(F.lit('{"value": '), "content", F.lit(', "whole": true}'))
    schema = f"value {data_type}, whole boolean"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    parsed = with_columns_no_pushdown(
        files, quick=F.from_json(envelope, f"{schema}, misfit string", options)
    )

    reparsed = _parse_json_by_level(envelope, StructType.fromDDL(schema))
    fallback = F.when(F.isnotnull("quick.misfit"), reparsed)
    parsed = with_columns_no_pushdown(
        parsed, read=F.coalesce(fallback, F.col("quick").dropFields("misfit"))
    )
    is_valid = (
        F.col("read.whole")
        & F.col("content").rlike(rf"^\s*\{opening_char}")
        & (F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1)
    )
    return parsed.withColumn("document", F.when(is_valid, F.col("read.value")))


def _parse_json_by_level(text: Column, data_type: DataType) -> Column:
    """Parse JSON recursively, reading each level as strings first to tolerate type mismatches."""
    if isinstance(data_type, ArrayType):
        elements = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        return F.transform(
            elements,
            lambda element: _parse_json_by_level(element, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return text.try_cast(data_type)

    def parse_fields(raw_struct: Column) -> Column:
        fields = [
            _parse_json_by_level(raw_struct[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(raw_struct.isNotNull(), F.struct(*fields))

    string_schema = ", ".join(f"{name} string" for name in data_type.names)
    return let(F.from_json(text, string_schema, _STRICT_JSON_OPTIONS), parse_fields)


def _json_error_status() -> Column:
    return F.when(F.isnull("document"), "error")
