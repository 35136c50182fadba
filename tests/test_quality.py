"""Tests for data quality checks on small models."""

from datetime import datetime

import pytest

from quotemill.operators.quality import (
    HISTORY_TESTS,
    Check,
    DataTest,
    list_violations,
    run_tests,
)
from tests.rows import companies, values, version

SUITE = [
    DataTest("orders", "id", Check.UNIQUE),
    DataTest("orders", "owner", Check.NOT_NULL),
    DataTest("orders", "owner", Check.RELATIONSHIPS, parent="owners"),
    DataTest("owners", "owner", Check.NOT_NULL),
]


@pytest.fixture
def models(spark):
    orders = [(1, "ann"), (1, "bo"), (1, "bo"), (2, None), (None, None), (None, "ann")]
    return {
        "orders": spark.createDataFrame(orders, "id int, owner string"),
        "owners": spark.createDataFrame([("ann",), ("ann",), ("BO",)], "owner string"),
    }


def test_nulls_fail_only_not_null_check_and_passing_checks_are_reported(models):
    assert values(run_tests(models, SUITE)) == [
        ("orders", "id", "unique", 1, False),
        ("orders", "owner", "not_null", 2, False),
        ("orders", "owner", "relationships", 2, False),
        ("owners", "owner", "not_null", 0, True),
    ]


def test_violations_include_row_counts(models):
    violations = values(
        list_violations(models, SUITE), "test_name", "offender", "row_count"
    )
    assert violations == [
        ("not_null", None, 2),
        ("relationships", "bo", 2),
        ("unique", "1", 3),
    ]


@pytest.mark.parametrize(
    ("priced", "failures"), [(["LIVE"], 0), (["LIVE", "DELETED"], 1)]
)
def test_current_version_is_required_only_for_tickers_still_in_source(priced, failures):
    start = datetime(2025, 1, 1)
    end = datetime(2025, 2, 1)
    history = companies(
        version("LIVE", "x", start), version("DELETED", "x", start, end)
    )
    models = {
        "dim_company": history,
        "fct_daily_prices": history.filter(history.ticker.isin(priced)),
    }
    assert sum(values(run_tests(models, HISTORY_TESTS), "failures")) == failures
