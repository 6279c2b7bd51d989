"""Check corpus queries against their plain SQL reference implementations, where available."""

import duckdb
import pytest

from meterbook.llm import queries
from meterbook.plain_sql import plain_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.embedding_duplicates,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for table in ("benchmark", "documents", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(plain_sql(query.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
