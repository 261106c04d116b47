from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from citylake.functions import geo, numbers, text, times
from tests.helpers import (
    LYON,
    PARIS,
    create_df,
    collect_ordered,
    collect_single_row,
    utc,
)


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(
        zip(inputs, collect_ordered(df.select(expression(F.col("x")).alias("y")), "y"))
    )


def test_iso_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2024-03-10T02:30:00": utc("2024-03-10 02:30"),
        "2024-03-01 06:00:00Z": utc("2024-03-01 06:00"),
        "2024-01-01T00:30:00+02:00": utc("2023-12-31 22:30"),
        "2024-01-01T00:00:00.25": utc("2024-01-01 00:00:00.250"),
        "2024-01-01T00:00:00.1234567-00:30": utc("2024-01-01 00:30:00.123456"),
        "1969-12-31T23:59:59": utc("1969-12-31 23:59:59"),
    }
    assert evaluate_expression(spark, times.parse_iso_time, expected) == expected


def test_partial_and_invalid_timestamps_parse_to_null(spark):
    inputs = [None, "", "2024", "2024-01-01", "2024-01-01T10:00", "2024-1-1T10:00:00"]
    inputs += ["2023-02-29T00:00:00", "2024-01-01T24:00:00", "2024-01-01T23:59:60"]
    inputs += [
        " 2024-01-01T10:00:00",
        "2024-01-01T10:00:00\n",
        "2024-01-01T10:00:00 UTC",
    ]
    assert set(evaluate_expression(spark, times.parse_iso_time, inputs).values()) == {
        None
    }


def test_parse_poll_time_accepts_exactly_two_formats(spark):
    expected = {
        "2024-01-01T10-05-07Z": utc("2024-01-01 10:05:07"),
        "2024-01-01T10:05:07Z": utc("2024-01-01 10:05:07"),
        "2024-01-01T10-05:07Z": None,
        "2024-01-01T10:05:07": None,
        "2025-00-00T99-00-00Z": None,
    }
    assert evaluate_expression(spark, times.parse_poll_time, expected) == expected


def test_dates_and_hours_use_utc_including_before_epoch(spark):
    timestamps = [utc("2024-07-01 00:10"), utc("1969-12-31 23:59:59.500")]

    def evaluate(expression):
        return list(
            evaluate_expression(spark, expression, timestamps, "timestamp").values()
        )

    assert evaluate(times.utc_date) == [date(2024, 7, 1), date(1969, 12, 31)]
    assert evaluate(times.utc_hour) == [0, 23]
    assert evaluate(lambda ts: times.floor_time(ts, times.HOUR)) == [
        utc("2024-07-01"),
        utc("1969-12-31 23:00"),
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {" 1.5 ": 1.5, "1.2e1": 12, ".5": 0.5, "5.": 5, "+3": 3}
    expected |= dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "1d", "0x10", "1,5", "\t1"]
    )
    assert evaluate_expression(spark, numbers.parse_number, expected) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_means_are_exact_regardless_of_partitioning(spark, partitions):
    readings = [0.1, 44.7, 0.2] * 333 + [15.0]
    df = create_df(spark, "x double", [(x,) for x in readings]).repartition(partitions)
    expected = float(sum(Fraction(str(x)) for x in readings) / len(readings))
    means_df = df.agg(
        numbers.decimal_mean(F.col("x")),
        numbers.fixed_point_mean("x", numbers.SCALE_TENTHS),
    )
    assert collect_ordered(means_df) == [(expected, expected)] == [(15.0, 15.0)]


def test_rounded_mean_rounds_half_to_even(spark):
    df = create_df(spark, "a double, b double", [(0.001, 0.002), (0.002, 0.003)])
    means = [
        numbers.rounded_mean(name, numbers.SCALE_THOUSANDTHS).alias(name)
        for name in "ab"
    ]
    assert collect_single_row(df.agg(*means)) == {"a": 0.002, "b": 0.002}


def test_distance_from_paris_to_lyon(spark):
    distance = geo.haversine_km(*map(F.lit, (*PARIS, *LYON))).alias("km")
    assert collect_single_row(spark.range(1).select(distance))["km"] == pytest.approx(
        391.499, abs=1e-3
    )


def test_csv_parsing_preserves_commas_and_quotes_in_fields_of_any_length(spark):
    long_field = 'say "hi", ' * 50_000
    line = 'a,"b,c",,"","' + long_field.replace('"', '""') + '",'
    fields = evaluate_expression(
        spark, lambda x: F.transform(text.split_csv_fields(x), text.csv_value), [line]
    )
    assert fields[line] == ["a", "b,c", None, None, long_field, None]


def test_only_first_letter_is_capitalized(spark):
    assert evaluate_expression(spark, text.capitalized, ["le havre"]) == {
        "le havre": "Le havre"
    }
