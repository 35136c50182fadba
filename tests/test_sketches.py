"""Tests that sketch-based approximate reports stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from quotemill.analytics.sketches import cardinality_estimates, heavy_hitter_tickers
from quotemill.plans.upkeep import add_to_sketches
from quotemill.queries import markets, staging
from quotemill.queries.inputs import Inputs
from quotemill.queries.statements import statement
from tests.comparison import run_sql
from tests.rows import raw_row, table, values


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def cleaned_rows(data_dir):
    cleaned_pdf = run_sql(statement("cleaned_prices"), data_dir).to_pandas()
    return cleaned_pdf.assign(
        month=[day.replace(day=1) for day in cleaned_pdf.warehouse_loaded_date]
    )


def check_cardinalities(estimates_df, data_dir):
    seen_keys = set()
    for actual, (month, month_pdf) in zip(
        values(estimates_df), cleaned_rows(data_dir).groupby("month"), strict=True
    ):
        bar_keys = set(zip(month_pdf.ticker, month_pdf.price_date, strict=True))
        seen_keys |= bar_keys
        assert actual[:2] == (month, len(month_pdf))
        assert actual[2:] == pytest.approx(
            (month_pdf.ticker.nunique(), len(bar_keys), len(seen_keys)), rel=0.03
        )


def test_cardinality_estimates_are_within_error_bounds(spark, data_dir):
    check_cardinalities(staging.approx_raw_cardinality(spark, data_dir), data_dir)


def test_incremental_loads_merge_into_stored_sketches(spark, sample_dir, store):
    raw_df = Inputs(spark, sample_dir).raw
    add_to_sketches(store, raw_df.where("load_date < '2025-01-15'"), batch_no=0)
    for _ in range(2):
        sketches_df = add_to_sketches(
            store, raw_df.where("load_date >= '2025-01-15'"), batch_no=1
        )
    check_cardinalities(cardinality_estimates(sketches_df), sample_dir)


def test_quantile_estimates_are_within_error_bounds(spark, data_dir):
    groups = run_sql(statement("prices_with_sector"), data_dir).to_pandas()
    groups = groups.groupby(
        ["sector", groups.price_date.map(lambda day: day.year)]
    ).daily_pct_change
    actual = values(markets.approx_change_quantiles(spark, data_dir))
    assert len(actual) == 5 * groups.ngroups
    for sector, year, percentile, size, estimate in actual:
        changes = groups.get_group((sector, year))
        tolerance = 0.001 * size + 1
        assert size == len(changes)
        assert (
            (changes < estimate).sum() - tolerance
            <= percentile / 100 * size
            <= (changes <= estimate).sum() + tolerance
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    cleaned_pdf = cleaned_rows(data_dir)
    actual = {
        row[:2]: row[2:]
        for row in values(staging.approx_heavy_tickers(spark, data_dir))
    }
    totals = cleaned_pdf.month.value_counts()
    for (month, ticker), count in (
        cleaned_pdf.groupby(["month", "ticker"]).size().items()
    ):
        if (month, ticker) in actual:
            month_rows, estimate = actual.pop((month, ticker))
            assert month_rows == totals[month]
            assert (
                count >= 0.009 * month_rows
                and abs(estimate - count) <= 0.001 * month_rows
            )
        else:
            assert count < 0.01 * totals[month]
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity():
    row_id = F.col("number")
    ticker = (
        F.when(row_id % 100 == 0, "AT_LIMIT")
        .when(row_id % 125 == 1, "BELOW")
        .otherwise(row_id.cast("string"))
    )
    raw_df = table("raw_prices", raw_row()).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(300_000)))
    )
    heavy_hitters_df = heavy_hitter_tickers(
        raw_df.repartition(4).withColumn("ticker", ticker)
    )
    [(name, estimate)] = values(heavy_hitters_df, "ticker", "row_estimate")
    assert (name, estimate) == ("AT_LIMIT", pytest.approx(3_000, abs=300))
