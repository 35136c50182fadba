"""Ticker segmentation by return, volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.returns import MIN_RETURNS, with_returns
from quotemill.functions.measures import dollar_volume
from quotemill.scratch import materialize

FEATURES = ["mean_return", "volatility", "liquidity"]


def build_risk_profiles(prices: DataFrame) -> DataFrame:
    """Compute mean log return, volatility and mean log dollar volume for each ticker with enough returns."""
    return (
        with_returns(prices.withColumn("log_value", F.log1p(dollar_volume())))
        .groupBy("ticker")
        .agg(
            F.count("log_return").alias("returns"),
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("volatility"),
            F.coalesce(F.avg("log_value"), F.lit(0.0)).alias("liquidity"),
        )
        .filter(F.col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def cluster_risk_profiles(
    prices: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Build risk profiles and assign each a ``cluster_no`` using k-means on the standardised features."""
    profiles = materialize(build_risk_profiles(prices), "risk-profiles")
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_samp(name)).alias(name) for name in FEATURES
    ]
    stats = profiles.agg(F.count("*").alias("tickers"), *stat_exprs).first()
    if not stats.tickers:
        return profiles.withColumn("cluster_no", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    vectors = profiles.withColumn(
        "features", array_to_vector(F.array(*map(standardise, FEATURES)))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
