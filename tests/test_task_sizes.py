"""Tests that partition count scales with table size so that task size stays bounded."""

import pytest

from quotemill import scratch
from quotemill.operators import skew
from quotemill.queries.catalog import QUERIES
from quotemill.queries.inputs import Inputs
from tests.rows import raw_row, values, weekdays, write_tables


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    days = list(enumerate(weekdays(200)))
    rows = [
        raw_row(f"T{i}", day, 1 + i + day_index // 6 / 77)
        for i in range(100)
        for day_index, day in days
    ]
    return write_tables(tmp_path_factory.mktemp("market"), raw_prices=rows)


@pytest.mark.parametrize(
    "name", ["exponential_trend", "relative_strength", "stale_price_runs"]
)
def test_series_partition_count_scales_with_input_size(
    spark, market, monkeypatch, name
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        skew,
        "_SERIES_BYTES",
        scratch.estimate_size_bytes(Inputs(spark, market).usable) // (3 * cores),
    )
    assert QUERIES[name](spark, market).rdd.getNumPartitions() >= 3 * cores


@pytest.mark.parametrize("stored", [False, True])
def test_large_table_scan_uses_small_splits_without_changing_session_conf(
    spark, market, monkeypatch, stored
):
    def read_raw_prices():
        inputs = Inputs(spark, market)
        return (
            inputs.new_warehouse("raw_prices").raw.read("raw_prices")
            if stored
            else inputs.raw
        )

    baseline_df = read_raw_prices()
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        scratch, "SPLIT_BYTES", scratch.estimate_size_bytes(baseline_df) // (3 * cores)
    )
    split_df = read_raw_prices()
    assert split_df.rdd.getNumPartitions() >= 3 * cores
    assert split_df.sparkSession is spark and split_df.schema == baseline_df.schema
    assert values(split_df) == values(baseline_df)
    assert spark.conf.getAll == original_conf
