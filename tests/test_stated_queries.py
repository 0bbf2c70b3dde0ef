"""Compare queries with DuckDB on sample, edge-case, all-null and empty tables, using small- and large-table plans."""

from functools import partial

import pytest

from tests import awkward_tables
from tests.stated_queries import REFERENCE_SQL
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_executed_plan,
    run_actions_concurrently,
    settings,
)

pytestmark = pytest.mark.slow

WRITERS = {
    "odd": awkward_tables.write_odd,
    "odd-distributed": partial(awkward_tables.write_odd, seed=8),
    "nulls": awkward_tables.write_nulls,
    "empty": awkward_tables.write_empty,
}


@pytest.fixture(scope="module", params=["sample", *WRITERS])
def outcomes(request, spark, tables, tmp_path_factory):
    data_dir = tables
    if request.param in WRITERS:
        data_dir = tmp_path_factory.mktemp(request.param)
        WRITERS[request.param](data_dir)

    def verify_query(query):
        result_df = query(spark, str(data_dir))
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL[query])
        plan = get_executed_plan(result_df)
        assert not [
            operator
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if operator in plan
        ]

    with settings(
        spark, LARGE_TABLE_CONF if request.param == "odd-distributed" else {}
    ):
        return run_actions_concurrently(
            {query: partial(verify_query, query) for query in REFERENCE_SQL}
        )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    outcomes[query].result()
