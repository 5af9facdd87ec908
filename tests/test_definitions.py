"""Check that every query with an exact SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.rows import assert_tables_equal, run_reference_sql
from vaultpulse.catalog import all_queries, load_sql_definition

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if load_sql_definition(name)]
)
def test_query_matches_reference_sql(spark, request, subtests, name):
    datasets = {
        kind: request.getfixturevalue(f"{kind}_tables")
        for kind in ("sample", "awkward", "extreme", "empty")
    }
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda tables: QUERIES[name](spark, tables).toArrow(), datasets.values()
        )
        for (kind, tables), actual in zip(datasets.items(), results):
            with subtests.test(kind):
                assert_tables_equal(actual, run_reference_sql(name, tables))
