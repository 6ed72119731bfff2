"""Tests comparing every query that has a SQL equivalent with DuckDB, on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starmart.operators import skew
from starmart.queries import all_queries
from tests.support import HOT_KEY_ROWS, assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "awkward_dir":
            patch.setattr(skew, "HOT_KEY_ROWS", HOT_KEY_ROWS)
        yield {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
