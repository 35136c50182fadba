"""Next-day forecasts. A single model for all tickers is trained before a cutoff date and applied from that date on."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.windows import preceding_aggregate, lag_by_ticker
from quotemill.models.linear import fit_least_squares
from quotemill.scratch import materialize

log = logging.getLogger(__name__)

# Rows in a trading day, week and month: the horizons of Corsi's heterogeneous autoregression (2009).
_RANGE_HORIZONS = (1, 5, 22)
_VOLUME_HISTORY = 20


@dataclass(frozen=True)
class ForecastErrors:
    """RMSE of the model and of a naive last-value baseline. Both are None if there are no examples."""

    examples: int
    model: float | None
    baseline: float | None


def forecast_range(prices: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the daily range, as a percentage of the close, from its trailing daily, weekly and monthly means."""
    actual = (F.col("high_price") - F.col("low_price")) / F.col("close_price") * 100
    features = {
        f"mean_{horizon}": preceding_aggregate(F.avg("actual_range"), horizon)
        for horizon in _RANGE_HORIZONS
    }
    ranges = prices.select("ticker", "price_date", actual.alias("actual_range"))
    examples = materialize(ranges.withColumns(features).dropna(), "range-examples")

    is_train = F.col("price_date") < cutoff
    predicted = fit_least_squares(
        examples.filter(is_train), list(features), F.col("actual_range")
    )
    return examples.filter(~is_train).select(
        *ranges.columns, predicted.alias("predicted_range")
    )


def forecast_volume(prices: DataFrame, cutoff: date) -> DataFrame:
    """Forecast daily log volume. ``baseline`` is the previous row's value.

    Volumes are centred on each ticker's trailing mean, so that one model fits both large and small companies.
    """
    level = F.col("level")
    price_move = F.least(F.abs(F.log("close_price") - F.log("open_price")), F.lit(0.2))
    features = {
        "last": lag_by_ticker("actual") - level,
        "last_but_one": lag_by_ticker("actual", 2) - level,
        "last_week": preceding_aggregate(F.avg("actual"), 5) - level,
        "last_move": lag_by_ticker("move"),
        **{
            f"weekday_{day}": (F.weekday("price_date") == day).cast("double")
            for day in range(1, 5)
        },
    }
    examples = materialize(
        prices.filter(F.col("volume") > 0)
        .select(
            "ticker",
            "price_date",
            F.log("volume").alias("actual"),
            price_move.alias("move"),
        )
        .withColumns(
            {
                "baseline": lag_by_ticker("actual"),
                "level": preceding_aggregate(F.avg("actual"), _VOLUME_HISTORY),
            }
        )
        .withColumns(features)
        .dropna(),
        "volume-examples",
    )

    is_train = F.col("price_date") < cutoff
    predicted = level + fit_least_squares(
        examples.filter(is_train), list(features), F.col("actual") - level
    )
    return examples.filter(~is_train).select(
        "ticker", "price_date", "actual", "baseline", predicted.alias("predicted")
    )


def report_errors(forecast: DataFrame) -> ForecastErrors:
    """Compute and log the model and baseline RMSE of a ``forecast_volume`` result."""

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("actual")) ** 2))

    errors = ForecastErrors(
        *forecast.agg(F.count("*"), rmse("predicted"), rmse("baseline")).first()
    )
    log.info("%s", errors)
    return errors
