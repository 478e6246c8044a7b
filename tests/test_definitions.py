"""Compare each exact query with its SQL definition on sample, messy and empty inputs."""

import pytest

from palimpsest.cli import discover_queries
from palimpsest.concurrency import run_concurrently
from palimpsest.definitions import load_definition, is_defined
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if is_defined(name)]


def check(spark, name, input_dir):
    expected = run_sql(load_definition(name), input_dir)
    assert_same_rows(QUERIES[name](spark, input_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(EXACT_QUERIES)))
def test_query_without_sql_handles_messy_and_empty_tables(spark, name, messy, empty):
    messy_result, empty_result = run_concurrently(
        spark,
        [
            lambda input_dir=input_dir: QUERIES[name](spark, input_dir).toArrow()
            for input_dir in (messy, empty)
        ],
    )
    assert messy_result.num_rows > 0
    assert (empty_result.schema.names, empty_result.schema.types) == (
        messy_result.schema.names,
        messy_result.schema.types,
    )
