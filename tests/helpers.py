"""Test data builders and result comparison helpers."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citylake import schemas

PARIS = (48.8566, 2.3522)
LYON = (45.7640, 4.8357)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def haversine_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts (missing keys become null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schemas.LANDED.get(schema, schema), rows))


def write_landed(output_dir: Path, tables: dict) -> str:
    """Write every landed table to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.LANDED.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_ordered(rows: DataFrame, *columns: str) -> list:
    """Collect rows in their current order as tuples, or as scalars if one column is given."""
    tuples = [
        tuple(row.values())
        for row in collect_records(rows.select(*columns) if columns else rows)
    ]
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def values(rows: DataFrame, *columns: str) -> list:
    """Like ``collect_ordered``, but sorted by the selected columns with nulls first."""
    return collect_ordered(
        rows.coalesce(1).sortWithinPartitions(*(columns or rows.columns)), *columns
    )


def collect_single_row(rows: DataFrame) -> dict:
    (row,) = collect_records(rows)
    return row


def with_row_numbers(rows: list[dict]) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows)]


def weather_row(date="2024-01-15T06:00:00", **fields) -> dict:
    return {
        "source_file": "2024/07149099999.csv",
        "station": "07149099999",
        "date": date,
        **fields,
    }


def bike_row(
    station_id="a", time="2025-01-16T10-00-00Z", bikes=5, slots=5, at=PARIS, **fields
):
    return {
        "source_file": f"snapshot_{time}.json",
        "station_id": station_id,
        "station_name": f"Station {station_id}",
        "latitude": at[0],
        "longitude": at[1],
        "bikes_available": bikes,
        "free_slots": slots,
        "reseau": "Network",
        "ville": "Paris",
        "timestamp": time,
        **fields,
    }


def sensor(value="10", name="pm25", time="2025-01-16T10:00:00Z", sensor_id="1") -> dict:
    parameter = {"name": name, "units": "µg/m³"}
    return {"id": sensor_id, "parameter": parameter, "value": value, "datetime": time}


def air_site(*sensors, at=PARIS, locality=None) -> dict:
    coordinates = {"latitude": at[0], "longitude": at[1]} if at else None
    location = {
        "id": 7,
        "name": "Site",
        "locality": locality,
        "coordinates": coordinates,
    }
    return {"location": location, "sensors": list(sensors)}


def air_document(*sites, day="2025-01-16", name="snapshots_100000.json") -> dict:
    return {
        "source_file": f"date={day}/{name}",
        "bronze_date": utc(day).date(),
        "results": list(sites),
    }


def physical_plan(rows: DataFrame) -> str:
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in schemas.LANDED:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual, expected) -> None:
    """Assert equal schemas and rows, ignoring row order, with a 1e-9 tolerance for floats."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            arrays = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _normalize_table(table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
