"""Check the corpus queries against their reference SQL on the test dataset and on synthetic edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rarecast.llm import queries, queries_sql
from rarecast.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows

STATEMENTS = {
    queries.quality_verdicts: queries_sql.RULE_STATISTICS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}
MODEL_DEPENDENT_COLUMNS = ("kept", "anomaly_score")


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    """Write a corpus of edge-case texts, their duplicates, and a chain where only adjacent texts are near duplicates."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    words = generate_text("chain", 400).split()
    chain = [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        chain[0].upper(),
        "é" * 500,
        "é" * 500,
        "é" * 499,
        "é" * 499,
    ]
    ids = list(range(len(texts), 0, -1))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": ["http://a.example/"] * len(ids),
            "html": texts,
        },
        "labels": {"doc_id": ids[:2], "quality": [0, 1]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_corpus"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect(config={"memory_limit": "3GB"}) as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(STATEMENTS[query]))
    assert_same_rows(
        query(spark, data_dir).drop(*MODEL_DEPENDENT_COLUMNS).toArrow(), expected
    )
