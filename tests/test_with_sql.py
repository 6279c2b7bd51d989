"""Check that each query with a plain SQL equivalent returns exactly the same rows as that SQL."""

import pytest

from meterbook.cli import discover_queries
from meterbook.plain_sql import has_plain_sql, plain_sql
from tests.support import assert_same_rows, open_duckdb


@pytest.fixture(scope="module")
def database(untidy_dir):
    return open_duckdb(untidy_dir)


@pytest.mark.parametrize(
    "query_name", [name for name in discover_queries() if has_plain_sql(name)]
)
def test_query_matches_plain_sql(query_name, query_results, database):
    expected = database.sql(plain_sql(query_name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query_results[query_name].result(), expected)
