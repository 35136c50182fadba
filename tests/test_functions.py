"""Tests for column expressions against hand-computed values and reference implementations."""

import hashlib
import math
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.analytics.trends import exponential_trend, relative_strength
from quotemill.functions import keys, measures, names, times, windows
from quotemill.operators.dimensions import dim_date
from tests.rows import returns_table, values


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns):
        inputs = {name: F.lit(value).cast("double") for name, value in columns.items()}
        return spark.range(1).withColumns(inputs).select(expression).first()[0]

    return evaluate_expression


@pytest.mark.parametrize(
    ("milliseconds", "day"),
    [
        (0, date(1970, 1, 1)),
        (-1, date(1969, 12, 31)),
        (86_399_999, date(1970, 1, 1)),
        (-62_135_596_800_000, date.min),
        (-62_135_596_800_001, None),
        (253_402_300_799_999, date.max),
        (253_402_300_800_000, None),
        (-(2**63), None),
    ],
)
def test_epoch_to_date_floors_to_day(evaluate, milliseconds, day):
    assert evaluate(times.epoch_to_date(F.lit(milliseconds).cast("long"))) == day


def test_wall_time_is_utc_during_session_timezone_dst_overlap(evaluate):
    ts = datetime(2024, 11, 3, 6, 30, 0, 123456)
    assert evaluate(times.to_wall_time(times.timestamp_literal(ts))) == ts
    assert (
        evaluate(
            times.wall_time_literal(
                ts.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
            )
        )
        == ts
    )


@pytest.mark.parametrize(
    ("moment", "text"),
    [
        (datetime(2025, 1, 31, 9, 5, 0, 250_999), "2025-01-31 09:05:00.250"),
        (datetime(2025, 1, 31, 9, 5, 0, 200_000), "2025-01-31 09:05:00.200"),
        (datetime(2025, 3, 9, 2, 30), "2025-03-09 02:30:00.000"),
    ],
)
def test_company_key_hashes_timestamp_at_millisecond_precision(evaluate, moment, text):
    expected = hashlib.md5(f"ÉLAN-{text}".encode()).hexdigest()
    assert (
        evaluate(keys.company_key(F.lit("ÉLAN"), times.wall_time_literal(moment)))
        == expected
    )


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    assert evaluate(
        keys.surrogate_key(F.lit("A"), F.lit(None))
        != keys.surrogate_key(F.lit("A"), F.lit(""))
    )


@pytest.mark.parametrize(
    ("close", "change"), [(0.00015, 0.0002), (-0.03125, -0.0313), (math.inf, math.inf)]
)
def test_measures_round_half_away_from_zero(evaluate, close, change):
    assert evaluate(measures.daily_change(), open_price=0, close_price=close) == change


def test_measures_propagate_null_and_nan(evaluate):
    assert evaluate(measures.daily_pct_change(), open_price=0, close_price=5) is None
    assert evaluate(measures.dollar_volume(), close_price=5, volume=None) is None
    assert math.isnan(
        evaluate(measures.daily_pct_change(), open_price=4, close_price=math.nan)
    )


def test_normalize_ticker_trims_only_spaces_and_uppercases_unicode(evaluate):
    assert evaluate(names.normalize_ticker(F.lit("  straße\t "))) == "STRASSE\t"


@pytest.mark.parametrize(
    ("path", "run"),
    [
        ("x/date=test_1/date=2/p", "test_1"),
        ("x/date=/date=2/p", None),
        ("x/date=2", None),
        ("x/p", None),
    ],
)
def test_run_name_is_parsed_from_first_date_partition(evaluate, path, run):
    assert evaluate(names.run_name(F.lit(path))) == run


def evaluate_on_series(series, expression):
    df = returns_table({"A": series}).withColumn(
        "n", F.row_number().over(windows.by_ticker())
    )
    return (
        df.withColumn("y", expression).orderBy("price_date").toArrow()["y"].to_numpy()
    )


@pytest.mark.parametrize("rows", [2, 13, 21, 200])
def test_trailing_statistics_are_unaffected_by_outlier_outside_window(rows):
    series = np.random.default_rng(1).normal(size=600)
    series[50], series[300:520] = 1e12, 0.1
    frames = np.lib.stride_tricks.sliding_window_view(
        np.r_[[np.nan] * (rows - 1), series], rows
    )
    mean = evaluate_on_series(series, windows.trailing_mean("log_return", rows))
    stddev = evaluate_on_series(series, windows.trailing_stddev("log_return", rows))
    np.testing.assert_allclose(mean, frames.mean(axis=1), rtol=1e-10)
    np.testing.assert_allclose(
        stddev, frames.std(axis=1, ddof=1), rtol=1e-10, atol=1e-15
    )
    assert stddev[519] == 0


def test_decayed_sum_matches_pandas_ewm_over_full_calendar():
    series = np.random.default_rng(2).lognormal(5, 3, size=2870)
    expected = pd.Series(series).ewm(alpha=0.2).sum()
    actual = evaluate_on_series(
        series, windows.decayed_sum(F.col("log_return"), F.col("n"), 0.8)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("decay", [0.0, 0.1, 0.5])
def test_decayed_sum_handles_fast_decay_across_block_boundaries(decay):
    series = np.random.default_rng(3).lognormal(5, 3, size=3000)
    actual = evaluate_on_series(
        series, windows.decayed_sum(F.col("log_return"), F.col("n"), decay)
    )
    np.testing.assert_allclose(
        actual, list(accumulate(series, lambda acc, x: decay * acc + x)), rtol=1e-12
    )


def test_short_period_ema_and_rsi_match_reference_on_long_series():
    prices = 100 + np.random.default_rng(4).normal(size=3000).cumsum()
    prices_df = returns_table({"A": prices}).withColumnRenamed(
        "log_return", "adj_close_price"
    )
    ema = [
        row[1]
        for row in values(exponential_trend(prices_df, fast=3), "price_date", "ema_3")
    ]
    np.testing.assert_allclose(
        ema, list(accumulate(prices, lambda mean, price: (mean + price) / 2))
    )

    def apply_wilder_smoothing(deltas):
        return np.array(
            list(
                accumulate(
                    deltas[2:],
                    lambda mean, delta: (mean + delta) / 2,
                    initial=deltas[:2].mean(),
                )
            )
        )

    gain = apply_wilder_smoothing(np.diff(prices).clip(0))
    loss = apply_wilder_smoothing((-np.diff(prices)).clip(0))
    rsi = [
        row[1]
        for row in values(relative_strength(prices_df, 2), "price_date", "strength")
    ]
    np.testing.assert_allclose(rsi, 100 * gain / (gain + loss))


def test_dim_date_excludes_end_date_and_uses_iso_weeks(spark):
    days = dim_date(spark).collect()
    assert (len(days), days[-1].date_key) == (4017, date(2030, 12, 30))
    assert days[366] == (
        date(2021, 1, 1),
        2021,
        1,
        1,
        "Jan",
        53,
        1,
        5,
        "Fri",
        True,
        False,
    )
    assert days[368][-4:] == (0, "Sun", False, True)


def test_round_half_up_matches_spark_round(spark):
    ties = (F.col("id") - 20_000 + 0.5) / 10_000
    random_values = F.randn(1) * F.pow(F.lit(10), F.col("id") % 30 - 8)
    edge_cases = F.lit([math.nan, math.inf, -math.inf, -0.0, -1e-9, 1.7e308, None])
    df = spark.range(40_000).select(
        F.explode(F.array(ties, random_values, F.get(edge_cases, F.hash("id") % 7)))
    )
    actual = measures.round_half_up(F.col("col")).cast("string")
    expected = F.round("col", 4).cast("string")
    assert df.where(~actual.eqNullSafe(expected)).collect() == []
