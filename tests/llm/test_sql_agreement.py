"""Test that the deduplication queries match their reference SQL."""

import pytest

from tests.support import assert_same_rows, run_sql
from troyline.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_folder, query):
    sf_dir = str(data_folder / "sf0.01")
    assert_same_rows(
        query(spark, sf_dir).toArrow(), run_sql(SQL_BY_QUERY[query], sf_dir)
    )
