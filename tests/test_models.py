"""Tests for the fitted models, using holdout accuracy and recovery of known patterns in synthetic market data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from quotemill.models.anomalies import compute_anomaly_scores
from quotemill.models.classifier import predict_sectors, report_accuracy
from quotemill.models.forecasts import report_errors, forecast_volume
from quotemill.models.garch import forecast_volatility
from quotemill.operators.staging import stage_prices
from quotemill.operators.validation import usable_prices
from quotemill.queries.inputs import Inputs
from quotemill.queries.statements import statement
from tests.comparison import run_sql
from tests.rows import raw_row, returns_table, table, values, weekdays

CUTOFF = date(2025, 4, 1)


def run_reference_sql(name, data_dir):
    return (
        run_sql(statement(name), data_dir)
        .to_pandas()
        .sort_values(["ticker", "price_date"])
    )


def test_sector_classifier_beats_baseline_without_label_leakage(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    sector_map = inputs.table("sector_map")
    predictions = predict_sectors(inputs.returns, sector_map)
    accuracy = report_accuracy(predictions)
    assert accuracy.model >= accuracy.baseline + 0.2
    assert all(0 <= confidence <= 1 for confidence in values(predictions, "confidence"))

    test_tickers = values(predictions.where("split_name = 'test'"), "ticker")
    relabelled = sector_map.withColumn(
        "sector",
        F.when(F.col("ticker").isin(test_tickers), "Mining").otherwise(F.col("sector")),
    )
    relabelled_predictions = predict_sectors(inputs.returns, relabelled)
    assert values(relabelled_predictions, "ticker", "predicted_sector") == values(
        predictions, "ticker", "predicted_sector"
    )


def test_classifier_runs_in_session_with_observed_metrics(spark, hostile_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    inputs = Inputs(spark, hostile_dir)
    sector_map = inputs.table("sector_map").where(
        F.col("sector").isin("Energy", "Other")
    )
    assert min(values(predict_sectors(inputs.returns, sector_map), "confidence")) >= 0.5


@pytest.mark.parametrize("sectors", [[], ["Energy"], ["Energy", "Other"]])
def test_classifier_handles_few_labels_and_constant_series(spark, hostile_dir, sectors):
    inputs = Inputs(spark, hostile_dir)
    predictions = predict_sectors(
        inputs.returns, inputs.table("sector_map").where(F.col("sector").isin(sectors))
    )
    assert "FLAT" in values(predictions, "ticker")
    for sector, confidence in values(predictions, "predicted_sector", "confidence"):
        assert (
            (sector in sectors and 0 <= confidence <= 1)
            if sectors
            else (sector, confidence) == (None, None)
        )


def test_volume_forecast_beats_naive_baseline_without_lookahead_bias(spark, sample_dir):
    prices = Inputs(spark, sample_dir).usable
    forecast = forecast_volume(prices, CUTOFF)
    errors = report_errors(forecast)
    assert errors.model <= 0.95 * errors.baseline

    bars = (
        run_reference_sql("usable_prices", sample_dir)
        .astype({"volume": float})
        .query("volume > 0")
    )
    bars["before"] = bars.groupby("ticker").volume.shift()
    examples = bars[
        (bars.groupby("ticker").cumcount() >= 20) & (bars.price_date >= CUTOFF)
    ]
    np.testing.assert_allclose(
        [row[2:4] for row in values(forecast)], np.log(examples[["volume", "before"]])
    )

    change_date = date(2025, 5, 1)
    factor = F.when(F.col("price_date") >= change_date, 3).otherwise(1)
    scaled_columns = {name: F.col(name) * factor for name in ("volume", "close_price")}
    perturbed_forecast = forecast_volume(prices.withColumns(scaled_columns), CUTOFF)
    expected, actual = (
        [row[-1] for row in values(df) if row[1] <= change_date]
        for df in (forecast, perturbed_forecast)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_garch_recovers_parameters_of_simulated_series():
    rng = np.random.default_rng(6)
    omega, alpha, beta = 2e-5, 0.12, 0.83
    series, next_variance = {}, []
    for number in range(10):
        variance, returns = omega / (1 - alpha - beta), []
        for _ in range(2_800 - 50 * number):
            returns.append(rng.normal(0, np.sqrt(variance)))
            variance = omega + alpha * returns[-1] ** 2 + beta * variance
        series[f"G{number}"] = np.array(returns)
        next_variance.append(variance)

    forecast = (
        forecast_volatility(returns_table(series))
        .toArrow()
        .to_pandas()
        .sort_values(["ticker", "days_ahead"])
    )
    next_day = forecast[forecast.days_ahead == 1]
    assert set(forecast.model) == {"garch"}
    np.testing.assert_allclose(
        [next_day.alpha.mean(), next_day.beta.mean()], [alpha, beta], atol=0.02
    )
    np.testing.assert_allclose(
        next_day.forecast_volatility, np.sqrt(252 * np.array(next_variance)), rtol=0.1
    )
    long_run_deviation = (
        forecast.forecast_volatility - forecast.long_run_volatility
    ).abs()
    assert long_run_deviation.groupby(forecast.ticker).is_monotonic_decreasing.all()


def test_short_flat_and_homoskedastic_series_fall_back_to_constant_variance():
    series = {
        "EVEN": np.tile([0.01, -0.01], 200),
        "FLAT": np.zeros(100),
        "SHORT": np.array([0.03, -0.03]),
    }
    actual = values(
        forecast_volatility(returns_table(series), days=1),
        "ticker",
        "model",
        "forecast_volatility",
    )
    assert [row[1] for row in actual] == ["constant"] * 3
    np.testing.assert_allclose(
        [row[2] for row in actual], np.sqrt(252) * np.array([0.01, 0, 0.03])
    )


def test_garch_fits_fifty_returns_with_strong_volatility_clustering():
    returns = np.tile([1, -1], 25) * np.repeat([0.002, 0.06, 0.002], [20, 10, 20])
    assert values(
        forecast_volatility(returns_table({"YOUNG": returns}), days=1), "model"
    ) == ["garch"]


def test_injected_anomalies_rank_above_market_wide_crash():
    rng = np.random.default_rng(8)
    days, rows = weekdays(150), {}
    for number in range(30):
        close, volatility = 50.0, rng.uniform(0.01, 0.04)
        for index, day in enumerate(days):
            open_price = close * np.exp(rng.normal(0, volatility / 2))
            close = open_price * np.exp(
                rng.normal(-5 * volatility if index == 100 else 0, volatility)
            )
            high_low = dict(
                high=max(open_price, close) * (1 + volatility / 2),
                low=min(open_price, close),
            )
            volume = int(rng.lognormal(10 + number / 5, 0.3))
            rows[number, index] = raw_row(
                f"T{number}", day, close, open=open_price, volume=volume, **high_low
            )
    # Inject anomalies: a misplaced decimal point, an outlier high price, and a volume in the wrong unit.
    rows[1, 40] |= {
        field: rows[1, 40][field] * 10
        for field in ("open", "high", "low", "close", "adj_close")
    }
    rows[2, 50]["high"] *= 2
    rows[3, 60]["volume"] *= 1_000

    scores = compute_anomaly_scores(
        usable_prices(stage_prices(table("raw_prices", *rows.values())))
    )
    assert values(scores, "review_rank") == list(range(1, len(rows) + 1))
    assert values(
        scores.where("is_suspicious"), "ticker", "price_date", "main_feature"
    ) == [
        ("T1", days[40], "reversal"),
        ("T1", days[41], "opening_gap"),
        ("T2", days[50], "range"),
        ("T3", days[60], "volume"),
    ]
