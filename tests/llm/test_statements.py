"""DuckDB parity tests for queries that have a SQL equivalent.

The input is the sample corpus plus two copies of each edge-case text.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridsentry.llm import queries, queries_sql
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS

STATEMENTS = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def corpus(small_export, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, text_column in (
        ("documents", "text"),
        ("benchmark", "text"),
        ("pages", "html"),
    ):
        table = pq.read_table(f"{small_export}/{name}.parquet")
        id_column = table.column_names[0]
        edge_case_rows = [
            {id_column: -i, text_column: text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ]
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(combined_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_rows_equal(query(spark, corpus), run_sql(corpus, STATEMENTS[query]))
