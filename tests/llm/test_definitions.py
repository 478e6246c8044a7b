"""Tests for the exact corpus queries against their SQL definitions, using sample and edge-case documents."""

import duckdb
import pytest

from palimpsest.definitions import load_definition
from palimpsest.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_overlapping_docs


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = queries.read_table(spark, small, "documents").select("doc_id", "text")
    docs.union(
        documents(spark, EDGE_CASE_DOCS + generate_overlapping_docs(1, 60, 300, 150))
    ).write.parquet(f"{path}/documents.parquet")
    # Synthetic edge cases: a short item, one with a null ID, and two with no words.
    edge_case_items = [
        ("7", "Row, comes: twice"),
        (None, "one"),
        ("8", None),
        ("9", "?!"),
    ]
    items = queries.read_table(spark, small, "benchmark").selectExpr(
        "string(item_id) as item_id", "text"
    )
    items.union(spark.createDataFrame(edge_case_items, items.schema)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "benchmark_overlap"]
)
def test_query_matches_sql_definition(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet/*.parquet").create_view(
                table
            )
        expected = connection.sql(load_definition(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder), expected)
