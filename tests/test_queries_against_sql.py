"""Tests that compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_DATA_CONF, to_multiset, collect_multiset, run_sql
from tradeloom.queries.catalog import QUERIES
from tradeloom.session import session_settings

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def cases(tiny_data, awkward_data):
    return {"plain": (tiny_data, {}), "awkward": (awkward_data, LARGE_DATA_CONF)}


@pytest.fixture(scope="module")
def results(request, spark, cases):
    """Run the selected queries concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(name, case):
        session, (data_dir, settings) = spark.newSession(), cases[case]
        with session_settings(session, settings):
            return collect_multiset(QUERIES[name](session, data_dir))

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["case"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["plain", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(cases, results, name, case):
    expected = to_multiset(run_sql(cases[case][0], STATEMENTS[name]))
    assert results[name, case].result() == expected
    assert (
        expected or case == "plain"
    ), "The awkward tables should give every query something to return."
