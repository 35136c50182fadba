"""Tests for the Spark physical plan properties that the jobs rely on at scale."""

import pytest

from quotemill.operators.history import membership_spells, rebuild_history
from quotemill.queries.catalog import QUERIES
from quotemill.sources.tables import table_path


@pytest.fixture
def plan_of(spark, hostile_dir, as_if_large, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(name):
        QUERIES[name](spark, hostile_dir).explain()
        return capsys.readouterr().out

    return explain


def test_staging_deduplicates_before_its_only_shuffle(plan_of):
    _, before_shuffle = plan_of("stage_prices").split("Exchange ")
    assert "WindowGroupLimit" in before_shuffle


def test_top_movers_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_movers")


def test_volatility_report_pushes_down_date_filter(plan_of):
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan_of("sector_volatility_top_ten")


def test_failure_details_pushes_down_null_filter(plan_of):
    assert "Or(Or(IsNull(date),IsNull(ticker)),IsNull(close))" in plan_of(
        "failure_details"
    )


def test_small_history_is_broadcast_to_avoid_extra_price_shuffle(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    prices_plan, _ = plan_of("prices_with_sector").split("BroadcastExchange")
    assert prices_plan.count("Exchange ") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "lists"),
    [(rebuild_history, "sector_feed"), (membership_spells, "universe_symbols")],
)
def test_snapshot_numbering_avoids_single_partition_and_salts_large_snapshots(
    spark, hostile_dir, capsys, job, lists
):
    job(spark.read.parquet(table_path(hostile_dir, lists))).explain()
    plan = capsys.readouterr().out
    assert "SinglePartition" not in plan and "lane" in plan


def test_coverage_prunes_scan_to_staging_filter_columns(plan_of):
    assert "ReadSchema: struct<date:date,close:double,ticker:string>" in plan_of(
        "company_key_coverage"
    )


@pytest.mark.parametrize(
    "name",
    [
        "exponential_trend",
        "max_drawdown",
        "moving_average_signals",
        "period_bars",
        "relative_strength",
        "rolling_volatility",
        "stale_price_runs",
        "value_at_risk",
        "volume_spikes",
        "year_high_low",
    ],
)
def test_time_series_report_adds_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange ") == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "fact_first_version_backfill",
        "prices_with_sector",
        "survivorship_bias",
        "extract_vs_warehouse",
    ],
)
def test_large_tables_use_equi_joins_without_forced_broadcast(plan_of, name):
    plan = plan_of(name)
    assert "Broadcast" not in plan and "Cartesian" not in plan
