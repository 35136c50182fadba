"""Tests for peers, clusters, correlated pairs and the market factor against brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.models import twins
from quotemill.models.twins import find_correlated_tickers
from quotemill.queries.statements import statement
from tests.comparison import run_sql
from tests.rows import returns_table, table, values, weekdays


def return_matrix(data_dir, column):
    returns = run_sql(statement("daily_returns"), data_dir).to_pandas()
    return returns.pivot(index="price_date", columns="ticker", values=column)


def pairwise_correlations(matrix):
    """Return the overlapping day count and correlation for each ticker pair.

    Skips pairs with fewer than 60 overlapping days, or where either series is constant over the overlap.
    """
    correlations = {}
    series = {ticker: column.to_numpy() for ticker, column in matrix.items()}
    for a, returns_a in series.items():
        for b, returns_b in series.items():
            overlap = ~np.isnan(returns_a + returns_b)
            if (
                a < b
                and overlap.sum() >= 60
                and np.ptp(returns_a[overlap])
                and np.ptp(returns_b[overlap])
            ):
                correlations[a, b] = (
                    overlap.sum(),
                    np.corrcoef(returns_a[overlap], returns_b[overlap])[0, 1],
                )
    return correlations


@pytest.fixture(scope="module")
def odd_market():
    rng = np.random.default_rng(4)
    series = {f"N{i:02}": rng.normal(0, 0.02, 200) for i in range(30)}
    for returns in series.values():
        returns[rng.random(200) < 0.1] = np.nan
    series |= {f"COPY{i}": series["N00"] for i in range(15)}
    volatile_returns = rng.normal(0, 0.2, 200)
    series["EARLY"] = np.r_[
        volatile_returns[:60], volatile_returns[60:120] / 100, [np.nan] * 80
    ]
    series["LATE"] = np.r_[
        [np.nan] * 60, volatile_returns[60:120] / 100, volatile_returns[120:]
    ]
    series["TOO_LATE"] = np.r_[
        [np.nan] * 61, volatile_returns[61:120], -volatile_returns[120:]
    ]
    series["FROZEN"] = np.r_[[0.1] * 120, rng.normal(0, 0.02, 80)]
    series["DRIFT"] = 0.5 + series["N01"] * 1e-7 + rng.normal(0, 5e-10, 200)
    series["FLAT"] = np.zeros(200)
    return series


def test_finds_correlated_pairs_among_ten_thousand_series(spark):
    rng = np.random.default_rng(7)
    num_pairs = 5_000
    days = weekdays(100)
    returns_a = rng.normal(0, 0.02, (num_pairs, len(days)))
    returns_b = returns_a + rng.normal(0, 0.009, returns_a.shape)
    returns = {
        "ticker": np.repeat(
            [f"{prefix}{i}" for prefix in "AB" for i in range(num_pairs)], len(days)
        ),
        "price_date": days * (2 * num_pairs),
        "simple_return": np.r_[returns_a, returns_b].ravel(),
    }
    expected = {
        (f"A{i}", f"B{i}")
        for i in range(num_pairs)
        if np.corrcoef(returns_a[i], returns_b[i])[0, 1] >= 0.9
    }
    actual = set(
        values(
            find_correlated_tickers(spark.createDataFrame(pa.table(returns))),
            "ticker_a",
            "ticker_b",
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 3_000


def check_correlated_pairs(rows, matrix):
    day_counts = matrix.count().to_numpy()
    traded = matrix.notna().astype(float)
    overlap = traded.T @ traded
    correlation = matrix.corr(min_periods=60)
    is_correlated = (correlation >= 0.9) & (
        5 * overlap >= 4 * np.maximum.outer(day_counts, day_counts)
    )
    expected = {
        (a, b) for a, b in is_correlated.stack().loc[lambda mask: mask].index if a < b
    }
    actual = [(a, b) for a, b, *_ in rows]
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    assert set(actual) <= expected
    np.testing.assert_allclose(
        [row[2:] for row in rows],
        [(overlap[a][b], correlation[a][b]) for a, b in actual],
    )


@pytest.mark.parametrize(
    "kind", ["at the limits", "with a private jump", "by a shared jump"]
)
def test_finds_correlated_pairs_near_thresholds_or_with_outliers(kind):
    rng = np.random.default_rng(5)
    series = {}
    for i in range(300):
        a = rng.normal(0, 0.02, 180)
        b = a + rng.normal(0, 0.009, 180)
        a[:29], b[-29:] = np.nan, np.nan
        if kind == "with a private jump":
            a[-1 - i % 29] = 2.5
        elif kind == "by a shared jump":
            b[:-29] = rng.normal(0, 0.02, 151)
            a[30 + i % 120] = b[30 + i % 120] = 2.5
        series |= {f"A{i}": a, f"B{i}": b}
    check_correlated_pairs(
        values(find_correlated_tickers(returns_table(series))), pd.DataFrame(series)
    )
