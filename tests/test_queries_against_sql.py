"""Check each query that has a reference SQL definition against the results of that SQL.

The sample dataset uses the small-table plans; the edge-case dataset uses the large-table plans.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from assaylake import queries
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, settings

QUERIES = queries.get_query_registry()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
FINAL_ORDER_BY_PATTERN = re.compile(r"ORDER BY (?:[^()]|\(\w+\))*\Z")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def outcomes(request, spark):
    """Return the data directory and a future per selected query. Jobs are small, so run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(spark, LARGE_DATA_CONF if request.param == "awkward_dir" else {}):
        with ThreadPoolExecutor(5) as pool:
            names = dict.fromkeys(test.callspec.params["name"] for test in tests)
            return data_dir, {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    actual = futures[name].result()
    expected = run_sql(data_dir, SQL[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(
        actual, expected, ordered=bool(FINAL_ORDER_BY_PATTERN.search(SQL[name]))
    )
