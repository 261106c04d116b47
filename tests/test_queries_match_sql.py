"""Compare each query with its reference SQL, if any, on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from citylake.queries import (
    air_sql,
    audit_sql,
    bikes_sql,
    cross_sql,
    streams_sql,
    weather_sql,
)
from citylake.queries.catalog import QUERIES
from citylake.sources.table import NoDataError
from tests.helpers import assert_same_table, physical_plan, run_sql, write_landed
from tests.odd_tables import generate_edge_case_tables

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (weather_sql, bikes_sql, air_sql, cross_sql, audit_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
SYNTHETIC_DATASETS = ["odd", "empty"]
QUERIES_REQUIRING_DATA = ["weather_gold_build", "weather_report", "air_report"]
COMPARISON_CASES = [
    (name, dataset)
    for name in SQL_BY_QUERY
    for dataset in ["given", *SYNTHETIC_DATASETS]
    if not (name in QUERIES_REQUIRING_DATA and dataset == "empty")
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "given": str(data_root / "sf0.01"),
        "odd": write_landed(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_landed(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Small queries mostly wait, so they run concurrently."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, folders[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), COMPARISON_CASES)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    assert_same_table(actual, run_sql(folders[tables], SQL_BY_QUERY[name]))
    assert actual.num_rows > 0 or tables != "given"


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in QUERIES_REQUIRING_DATA]
)
def test_query_raises_no_data_error_on_empty_input(results, name, tables):
    with pytest.raises(NoDataError, match="There is no data in"):
        results[name, tables].result()


@pytest.mark.parametrize("tables", SYNTHETIC_DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys()))
def test_query_without_reference_sql_is_empty_iff_input_is_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty")
