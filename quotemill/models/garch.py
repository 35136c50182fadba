"""Per-ticker GARCH(1, 1) fitting (Bollerslev, 1986) and volatility forecasting.

The next day's variance is ``omega + alpha * shock ** 2 + beta * variance``, using today's shock and variance.
Variance targeting ties ``omega`` to the ticker's overall variance. The other two parameters maximise the Gaussian
likelihood in a coarse-to-fine grid search. Each task vectorises the fit across tickers, one array operation per day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.measures import TRADING_DAYS_PER_YEAR
from quotemill.models.series import flatten, return_series, slices
from quotemill.workers import ship_with_tasks

ship_with_tasks(__name__)

# The search runs over the log-odds of the persistence (alpha + beta) and of alpha's share of it.
_START = (2.0, -2.0)
_FIRST_STEP = 1.5
_LIMIT = 7.0
_GRID = np.array([(x, y) for x in range(-2, 3) for y in range(-2, 3)], dtype=float)
_GRID_REFINEMENTS = 8
# AIC threshold for two extra parameters, expressed as twice the gain in log-likelihood.
_MIN_LIKELIHOOD_GAIN = 4.0

_FIT_SCHEMA = """ticker string, last_date date, return_count long, alpha double, beta double, likelihood_gain double,
          long_run_variance double, next_variance double"""


def _to_garch_parameters(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    persistence, alpha_share = np.moveaxis(1 / (1 + np.exp(-logits)), -1, 0)
    return persistence * alpha_share, persistence * (1 - alpha_share)


def _run_filter(
    shocks_by_step: list[np.ndarray], alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return -2 * log-likelihood and the next variance per ticker and candidate, for unit-variance series."""
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    for sq_shocks in shocks_by_step:
        active = slice(len(sq_shocks))
        deviance[active] += np.log(variance[active]) + sq_shocks / variance[active]
        variance[active] = (
            omega[active] + alpha[active] * sq_shocks + beta[active] * variance[active]
        )
    return deviance, variance


def _fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    # Sort by descending series length, so the tickers that still have returns at any step form a prefix.
    batch = batch.take(
        np.argsort(-np.bincount(flatten(batch, "values")[1]), kind="stable")
    )
    returns, row_idx = flatten(batch, "values")
    lengths = np.bincount(row_idx)
    sq_shocks = (returns - (np.bincount(row_idx, returns) / lengths)[row_idx]) ** 2
    long_run = np.bincount(row_idx, sq_shocks) / lengths
    sq_shocks = np.divide(
        sq_shocks,
        long_run[row_idx],
        out=np.ones_like(sq_shocks),
        where=long_run[row_idx] > 0,
    )
    offsets = np.cumsum(lengths) - lengths
    shocks_by_step = [
        sq_shocks[offsets[lengths > step] + step, None] for step in range(lengths[0])
    ]

    ticker_idx = np.arange(batch.num_rows)
    best_logits = np.tile(_START, (batch.num_rows, 1))
    for refinement in range(_GRID_REFINEMENTS):
        candidates = np.clip(
            best_logits[:, None] + _GRID * _FIRST_STEP / 2**refinement, -_LIMIT, _LIMIT
        )
        deviance, variance = _run_filter(
            shocks_by_step, *_to_garch_parameters(candidates)
        )
        best_idx = ticker_idx, deviance.argmin(axis=1)
        best_logits = candidates[best_idx]

    gain = lengths - deviance[best_idx]
    use_garch = gain > _MIN_LIKELIHOOD_GAIN
    alpha, beta = _to_garch_parameters(best_logits)
    return pa.record_batch(
        {
            "ticker": batch["ticker"],
            "last_date": batch["last_date"],
            "return_count": lengths,
            "alpha": np.where(use_garch, alpha, 0.0),
            "beta": np.where(use_garch, beta, 0.0),
            "likelihood_gain": np.where(use_garch, gain / 2, 0.0),
            "long_run_variance": long_run,
            "next_variance": long_run * np.where(use_garch, variance[best_idx], 1.0),
        }
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_fit_batch, slices(batches, 512))


def forecast_volatility(returns: DataFrame, days: int = 10) -> DataFrame:
    """Return each ticker's fitted model and annualised volatility forecast for each of the next ``days`` trading days.

    Every series is fitted. Those without volatility clustering fall back to the ``constant`` model instead of
    ``garch``. ``likelihood_gain`` is the gain in log-likelihood over that constant model.
    """
    fits = return_series(returns, "log_return", min_returns=1).mapInArrow(
        _fit_batches, _FIT_SCHEMA
    )
    persistence = F.col("alpha") + F.col("beta")
    long_run = F.col("long_run_variance")
    variance = long_run + persistence ** (F.col("days_ahead") - 1) * (
        F.col("next_variance") - long_run
    )
    return fits.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days)))
    ).select(
        "ticker",
        "last_date",
        "days_ahead",
        F.sqrt(TRADING_DAYS_PER_YEAR * variance).alias("forecast_volatility"),
        F.sqrt(TRADING_DAYS_PER_YEAR * long_run).alias("long_run_volatility"),
        F.when(persistence > 0, "garch").otherwise("constant").alias("model"),
        (long_run * (1 - persistence)).alias("omega"),
        "alpha",
        "beta",
        "return_count",
        "likelihood_gain",
    )
