"""Score and rank usable price bars for anomaly detection.

The baseline is fitted in three steps: each ticker's median and scale for every feature, the daily market-wide mean,
and the feature covariance. The score is the Mahalanobis distance of the residuals. A wide range on heavy volume
during a market crash therefore scores low, while a price spike that reverses the next day scores high.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.measures import clip
from quotemill.functions.windows import by_ticker, lag_by_ticker, unbounded_frame
from quotemill.models.linear import mean_products, weighted_sum
from quotemill.operators.ranking import number_rows
from quotemill.scratch import materialize

# Minimum scale for each log feature, to avoid dividing by a near-zero scale for constant series.
_MIN_SPREADS = {
    "opening_gap": 0.003,
    "intraday_move": 0.005,
    "range": 0.003,
    "volume": 0.2,
    "reversal": 0.005,
}
# Clip z-scores to this limit when fitting, so that outliers do not distort the model.
_CLIP_LIMIT = 4.0
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_RIDGE = 0.05


def _build_features(usable_bars: DataFrame) -> DataFrame:
    log_adj_close = F.log("adj_close_price")
    intraday_return = F.log("close_price") - F.log("open_price")
    bars = usable_bars.select(
        "ticker",
        "price_date",
        log_adj_close.alias("level"),
        intraday_return.alias("intraday_move"),
        (F.log("high_price") - F.log("low_price")).alias("range"),
        F.log1p("volume").alias("volume"),
    )
    log_price = F.col("level")
    lag_diff = log_price - lag_by_ticker(log_price)
    lead_diff = log_price - F.lead(log_price).over(by_ticker())
    # Price drift during a trading halt scales roughly with the square root of its length. A weekend is one night.
    gap_nights = F.greatest(
        F.datediff("price_date", lag_by_ticker("price_date")) - 2, F.lit(1)
    )
    return bars.withColumns(
        {
            "opening_gap": (lag_diff - F.col("intraday_move")) / F.sqrt(gap_nights),
            "reversal": F.when(
                lag_diff * lead_diff > 0, F.least(F.abs(lag_diff), F.abs(lead_diff))
            ).otherwise(0.0),
        }
    )


def _scale_by_ticker_history(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the ticker's median and IQR. Nulls become zero."""
    z_scores = []
    for name, min_scale in _MIN_SPREADS.items():
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75]).over(
            unbounded_frame(by_ticker())
        )
        features = features.withColumn(f"{name}_quartiles", quartiles)
        q1, median, q3 = (F.get(f"{name}_quartiles", index) for index in range(3))
        scale = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(min_scale))
        z_scores.append(
            F.coalesce((F.col(name) - median) / scale, F.lit(0.0)).alias(name)
        )
    return features.select("ticker", "price_date", *z_scores)


def _adjust_for_market(scaled: DataFrame) -> DataFrame:
    # The pseudocount shrinks the mean on days with few tickers, where it would otherwise cancel out an anomaly.
    market_means = [
        (F.sum(clip(F.col(name), _CLIP_LIMIT)) / (F.count("*") + 5)).alias(name)
        for name in _MIN_SPREADS
    ]
    daily_means = scaled.groupBy("price_date").agg(
        F.struct(*market_means).alias("market")
    )
    residuals = {name: F.col(name) - F.col("market")[name] for name in _MIN_SPREADS}
    # At most one row per calendar day, so it is safe to broadcast.
    return scaled.join(F.broadcast(daily_means), "price_date").withColumns(residuals)


def compute_anomaly_scores(
    usable_bars: DataFrame, score_threshold: float = 10.0
) -> DataFrame:
    """Return each usable bar's ``anomaly_score``, most extreme feature and 1-based ``review_rank``."""
    bars = _adjust_for_market(
        materialize(
            _scale_by_ticker_history(_build_features(usable_bars)), "bar-features"
        )
    )
    features = [F.col(name) for name in _MIN_SPREADS]
    covariance = mean_products(
        bars, [clip(feature, _CLIP_LIMIT) for feature in features]
    )
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(features)))
    )

    score = F.sqrt(sum(weighted_sum(features, row) ** 2 for row in whitening))
    top_feature = F.greatest(
        *[
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in _MIN_SPREADS
        ]
    )
    scored = bars.select(
        "ticker",
        "price_date",
        score.alias("anomaly_score"),
        top_feature["name"].alias("main_feature"),
    )
    return number_rows(
        scored, [], [F.desc("anomaly_score"), "ticker", "price_date"]
    ).select(
        *scored.columns,
        (F.col("anomaly_score") >= score_threshold).alias("is_suspicious"),
        F.col("place").alias("review_rank"),
    )
