"""Linear algebra on tall-and-skinny DataFrames. Only the sums of products are collected to the driver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_products(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    """Return the symmetric matrix of mean pairwise products of ``terms``, or zeros if ``df`` is empty."""
    names = [f"term_{index}" for index in range(len(terms))]
    upper_idx = np.triu_indices(len(terms))
    sum_exprs = [
        F.sum(F.col(names[i]) * F.col(names[j]))
        for i, j in zip(*upper_idx, strict=True)
    ]
    count, *totals = (
        df.select(*terms).toDF(*names).agg(F.count("*"), *sum_exprs).first()
    )
    matrix = np.zeros((len(terms), len(terms)))
    if count:
        matrix[upper_idx] = matrix.T[upper_idx] = np.array(totals, dtype=float) / count
    return matrix


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(
        float(weight) * term for term, weight in zip(terms, weights, strict=True)
    )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: Column
) -> Column:
    """Regress ``target`` on the features and an intercept in one pass, and return the prediction as a column."""
    terms = [F.lit(1.0), *map(F.col, features)]
    products = mean_products(train_df, [*terms, target])
    coefficients, *_ = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1])
    return weighted_sum(terms, coefficients)
