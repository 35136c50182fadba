"""Predict ticker sectors from price behaviour.

Returns within a sector are correlated even after controlling for the market. A ticker's features are therefore the
partial correlations of its returns with the mean return of each sector's training tickers, given the market.
A multinomial logistic regression maps these features to sector probabilities.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.returns import MIN_RETURNS
from quotemill.functions.measures import clip, correlation
from quotemill.functions.windows import by_ticker, unbounded_frame
from quotemill.operators.sectors import resolve_sector_map
from quotemill.scratch import materialize

log = logging.getLogger(__name__)

# A labelled ticker is held out if its MD5 hash starts with one of these digits: a deterministic 25% test split.
_TEST_DIGITS = ("0", "1", "2", "3")
_MAX_MOVE = 4.0


@dataclass(frozen=True)
class Accuracy:
    """Test-set accuracy of the model and of a majority-class baseline."""

    test_tickers: int
    model: float | None
    baseline: float | None


def _scale_returns(returns: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Scale returns by the ticker's mean absolute return, clip them, and add its sector label and split."""
    ticker_window = unbounded_frame(by_ticker())
    scaled_return = F.coalesce(
        F.try_divide("log_return", F.avg(F.abs("log_return")).over(ticker_window)),
        F.lit(0.0),
    )
    is_held_out = F.substring(F.md5("ticker"), 1, 1).isin(*_TEST_DIGITS)
    labels = resolve_sector_map(sector_map).select(
        "ticker",
        F.when(is_held_out, "test").otherwise("train").alias("split_name"),
        F.col("sector").alias("known_sector"),
    )
    return (
        returns.withColumns(
            {
                "move": clip(scaled_return, _MAX_MOVE),
                "returns": F.count("*").over(ticker_window),
            }
        )
        .filter(F.col("returns") >= MIN_RETURNS)
        .select("ticker", "price_date", "move")
        .join(labels, "ticker", "left")
        .fillna({"split_name": "unlabelled"})
    )


def _training_sector() -> Column:
    return F.when(F.col("split_name") == "train", F.col("known_sector"))


def _partial_correlation(x: Column, y: Column, control: Column) -> Column:
    x_control_corr = correlation(x, control)
    y_control_corr = correlation(y, control)
    variance_product = F.greatest(
        (1 - x_control_corr**2) * (1 - y_control_corr**2), F.lit(1e-6)
    )
    return F.coalesce(
        (correlation(x, y) - x_control_corr * y_control_corr)
        / F.sqrt(variance_product),
        F.lit(0.0),
    )


def _build_features(scaled_returns: DataFrame, sectors: list[str]) -> DataFrame:
    return_col = F.col("move")
    sector_returns = [
        F.when(_training_sector() == sector, return_col) for sector in sectors
    ]
    daily_stats = scaled_returns.groupBy("price_date").agg(
        F.avg(return_col).alias("market"),
        F.array(*[F.sum(sector_return) for sector_return in sector_returns]).alias(
            "sums"
        ),
        F.array(*[F.count(sector_return) for sector_return in sector_returns]).alias(
            "members"
        ),
    )
    # Leave each training ticker out of its own sector's mean, as for an unseen ticker, to avoid target leakage.
    peer_means = [
        F.try_divide(
            F.col("sums")[index] - F.coalesce(sector_return, F.lit(0.0)),
            F.col("members")[index] - sector_return.isNotNull().cast("int"),
        )
        for index, sector_return in enumerate(sector_returns)
    ]
    group_cols = ["ticker", "split_name", "known_sector"]
    has_peers = F.col("peers").isNotNull()
    partial_corr = _partial_correlation(
        F.when(has_peers, return_col), F.col("peers"), F.col("market")
    )
    return (
        scaled_returns.join(materialize(daily_stats, "sector-days"), "price_date")
        .select(
            *group_cols,
            return_col,
            "market",
            F.posexplode(F.array(*peer_means)).alias("sector_no", "peers")
        )
        .groupBy(*group_cols, "sector_no")
        .agg(clip(partial_corr, 1.0).alias("likeness"))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("sector_no", "likeness")))[
                "likeness"
            ].alias("likeness")
        )
    )


def predict_sectors(returns: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return a ``predicted_sector`` and its ``confidence`` for every ticker with enough returns.

    The model is fitted on the ``train`` split only. Both columns are null if there are no training labels.
    """
    scaled_returns = materialize(_scale_returns(returns, sector_map), "scaled-moves")
    sectors = sorted(
        row[0]
        for row in scaled_returns.select(_training_sector().alias("sector"))
        .dropna()
        .distinct()
        .collect()
    )
    if len(sectors) < 2:
        sector, confidence = (sectors[0], 1.0) if sectors else (None, None)
        fallback = {
            "predicted_sector": F.lit(sector).cast("string"),
            "confidence": F.lit(confidence).cast("double"),
        }
        return (
            scaled_returns.select("ticker", "split_name", "known_sector")
            .distinct()
            .withColumns(fallback)
        )

    features_df = materialize(
        _build_features(scaled_returns, sectors), "sector-features"
    )
    features_df = features_df.withColumn("features", array_to_vector("likeness"))
    train_df = features_df.withColumn(
        "label", F.array_position(F.lit(sectors), _training_sector()) - 1
    ).dropna()
    model = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-3).fit(
        train_df
    )
    # Score manually: the fitted model references its session, which is not serialisable once it has observed metrics.
    margins = [
        sum(
            (F.col("likeness")[index] * weight for index, weight in enumerate(weights)),
            F.lit(float(intercept)),
        )
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector,
            strict=True,
        )
    ]
    max_margin = F.array_max("margins")
    softmax_denominator = F.aggregate(
        "margins", F.lit(0.0), lambda acc, margin: acc + F.exp(margin - max_margin)
    )
    return features_df.withColumn("margins", F.array(*margins)).select(
        "ticker",
        "split_name",
        "known_sector",
        F.get(
            F.lit(sectors), F.array_position("margins", max_margin).cast("int") - 1
        ).alias("predicted_sector"),
        (1 / softmax_denominator).alias("confidence"),
    )


def report_accuracy(predictions: DataFrame) -> Accuracy:
    """Compute and log the accuracy of ``predict_sectors`` on the test split."""
    known_sector = F.col("known_sector")
    majority_sector = predictions.agg(
        F.mode(_training_sector(), deterministic=True)
    ).scalar()
    test_results = predictions.filter(F.col("split_name") == "test").select(
        (F.col("predicted_sector") == known_sector).cast("int").alias("model"),
        (majority_sector == known_sector).cast("int").alias("baseline"),
    )
    accuracy = Accuracy(
        *test_results.agg(F.count("*"), F.avg("model"), F.avg("baseline")).first()
    )
    log.info("%s", accuracy)
    return accuracy
