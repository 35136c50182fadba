"""Tests for invariants that must hold for any input, run against the edge-case tables."""

from pyspark.sql import functions as F

from quotemill.functions.times import wall_time_literal
from quotemill.operators.dimensions import dim_company
from quotemill.operators.facts import build_daily_fact
from quotemill.operators.history import (
    apply_snapshot,
    deduplicate_sector_feed,
    rebuild_history,
)
from quotemill.operators.history_audit import audit_history
from quotemill.operators.staging import deduplicate_bars, stage_prices
from quotemill.queries.inputs import Inputs
from quotemill.scratch import materialize
from tests.comparison import assert_same_rows
from tests.rows import RUN_TIMESTAMP, table, values


def test_staging_is_invariant_to_row_order_duplicates_and_batching(spark, hostile_dir):
    raw = Inputs(spark, hostile_dir).raw
    expected = stage_prices(raw).toArrow()
    assert_same_rows(
        stage_prices(
            raw.union(raw).repartition(7).sortWithinPartitions("low")
        ).toArrow(),
        expected,
    )
    odd_batch, even_batch = (
        stage_prices(raw.filter(F.pmod(F.hash(*raw.columns), 2) == bucket))
        for bucket in (1, 0)
    )
    assert_same_rows(deduplicate_bars(odd_batch.union(even_batch)).toArrow(), expected)


def test_incremental_snapshots_match_rebuilt_history_without_duplicating_prices(
    spark, hostile_dir
):
    inputs = Inputs(spark, hostile_dir)
    feed = inputs.table("sector_feed")
    history = table("company_snapshot")
    for snapshot_at in values(feed.select("snapshot_at").distinct(), "snapshot_at"):
        snapshot = deduplicate_sector_feed(
            feed.filter(F.col("snapshot_at") == wall_time_literal(snapshot_at))
        )
        history = materialize(apply_snapshot(history, snapshot, snapshot_at), "history")
    versions = values(history, "ticker", "sector", "dbt_valid_from", "dbt_valid_to")
    assert versions == values(
        rebuild_history(feed), "ticker", "sector", "valid_from", "valid_to"
    )

    companies = dim_company(history, RUN_TIMESTAMP)
    assert set(values(audit_history(companies), "overlap_count")) == {0}
    assert build_daily_fact(inputs.staged, companies).count() == inputs.staged.count()
