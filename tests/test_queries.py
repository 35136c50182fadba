"""Tests comparing catalog queries with their reference SQL on realistic, edge-case and empty tables."""

import pytest

from quotemill.plans.extract import EmptyExtractError
from quotemill.plans.publish import RunNotFoundError
from quotemill.queries.catalog import QUERIES
from quotemill.queries.statements import statement, list_statement_names
from quotemill.schemas import INPUT_TABLES
from tests.comparison import assert_same_rows, run_sql
from tests.rows import write_tables

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in list_statement_names()
]

# These columns are nondeterministic across runs, so each job's own tests cover them instead.
COLUMNS_NOT_IN_REFERENCE_SQL = {
    "daily_ingest_run": ["source_file"],
    "dim_company": ["dbt_loaded_at"],
    "incremental_ingest_run": ["source_file"],
    "load_file_results": ["first_error"],
    "publish_latest_partition": ["size_mb"],
}

EMPTY_INPUT_ERRORS = {
    "extract_prices": EmptyExtractError,
    "extract_smoke_run": EmptyExtractError,
    "daily_ingest_run": EmptyExtractError,
    "end_to_end_refresh": EmptyExtractError,
    "publish_latest_partition": RunNotFoundError,
}


def assert_matches_reference_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir).drop(
        *COLUMNS_NOT_IN_REFERENCE_SQL.get(name, [])
    )
    assert_same_rows(result.toArrow(), run_sql(statement(name), data_dir))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_reference_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_case_tables(
    spark, hostile_dir, as_if_large, name
):
    assert_matches_reference_sql(spark, name, hostile_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            QUERIES[name](spark, empty_dir)
    elif name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).count() == (
            5 if name == "marts_build" else 0
        )
