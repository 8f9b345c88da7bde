"""Test corpus queries against their SQL equivalents executed in DuckDB."""

import duckdb
import pytest

from cabflow.llm import queries
from cabflow.sources.tables import table_path
from tests.checks import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.quality_verdicts, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = (
            connection.sql(queries.load_query_sql(query.__name__))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(query(spark, sample_dir), expected)
