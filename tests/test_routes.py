"""Test routing on a synthetic street graph against brute force in exact arithmetic."""

import math
import random
from datetime import date

import numpy as np
import pytest
from citylake.operators.air.clean import clean_air
from citylake.queries.cross import street_pollution_daily
from tests.helpers import (
    PARIS,
    air_document,
    sensor,
    air_site,
    values,
    write_landed,
)

DAYS = [date(2025, 1, 16), date(2025, 1, 17)]
GRID_SIZE = 9


def make_air_document(readings_by_site: dict) -> dict:
    """Build an air document from a mapping of site coordinates to readings per day in ``DAYS``."""
    sites = [
        air_site(
            sensor(str(value), time=f"{day}T1{hour}:00:00Z", sensor_id=str(coords)),
            at=coords,
        )
        for coords, daily_readings in readings_by_site.items()
        for day, readings in zip(DAYS, daily_readings)
        for hour, value in enumerate(readings)
    ]
    return air_document(*sites)


def test_segment_uses_daily_mean_of_site_nearest_its_midpoint(spark, tmp_path):
    near_site, far_site = [
        (PARIS[0] + lat_offset, PARIS[1]) for lat_offset in (0.006, 0.02)
    ]
    tables = {
        "street_nodes": [(1, *PARIS), (2, PARIS[0] + 0.01, PARIS[1]), (3, 40.0, 2.0)],
        "street_edges": [
            (7, 1, 2, 1500, None),
            (8, 2, 1, 0, None),
            (9, 3, 3, 10, None),
        ],
        "street_air": [make_air_document({near_site: [[10, 20]]})],
        "air_snapshots": [make_air_document({PARIS: [[99]], far_site: [[99], [4]]})],
    }
    result_df = street_pollution_daily(spark, write_landed(tmp_path, tables))
    assert values(result_df) == [
        (7, DAYS[0], *near_site, 15, 22.5),
        (7, DAYS[1], *far_site, 4, 6),
    ]
