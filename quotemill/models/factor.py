"""Compute the first principal component of returns across all tickers.

The day-by-ticker matrix grows only with the number of tickers. Its day-by-day Gram matrix is bounded by the calendar
(at most 66 MB), takes one pass to compute, and yields the same leading component. Only the Gram matrix is collected
to the driver; a second pass projects each ticker's returns onto its leading eigenvector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.series import (
    DAY_NUMBERS,
    as_matrix,
    day_range,
    return_series,
    slices,
)
from quotemill.scratch import materialize
from quotemill.workers import ship_with_tasks

ship_with_tasks(__name__)

_BLOCK_DAYS = 128
_BLOCK_SCHEMA = "top long, left long, cells binary"


def _standardise_batch(batch: pa.RecordBatch) -> tuple[slice, np.ndarray]:
    days = day_range(batch)
    matrix = as_matrix(batch, days)
    matrix -= np.nanmean(matrix, axis=1, keepdims=True)
    matrix /= np.nanstd(matrix, axis=1, ddof=1, keepdims=True)
    return slice(days.start, days.stop), np.nan_to_num(matrix, copy=False)


def _get_block(gram: np.ndarray, row_start: int, col_start: int) -> np.ndarray:
    return gram[
        row_start : row_start + _BLOCK_DAYS, col_start : col_start + _BLOCK_DAYS
    ]


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of a partition's Gram matrix in square blocks, so they can be summed in parallel."""
    gram = np.zeros((DAY_NUMBERS, DAY_NUMBERS))
    for batch in slices(batches):
        days, matrix = _standardise_batch(batch)
        gram[days, days] += matrix.T @ matrix
    for row_start in range(0, DAY_NUMBERS, _BLOCK_DAYS):
        for col_start in range(0, row_start + 1, _BLOCK_DAYS):
            if (block := _get_block(gram, row_start, col_start)).any():
                yield pa.record_batch(
                    {
                        "top": [row_start],
                        "left": [col_start],
                        "cells": [block.tobytes()],
                    }
                )


def _sum_blocks(
    corner: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(block.as_buffer())
        for batch in batches
        for block in batch["cells"]
    )
    yield pa.record_batch(
        {"top": [corner[0]], "left": [corner[1]], "cells": [total.tobytes()]}
    )


def _compute_gram_matrix(series: DataFrame) -> np.ndarray:
    partial_blocks = series.mapInArrow(_compute_partial_gram, _BLOCK_SCHEMA)
    gram = np.zeros((DAY_NUMBERS, DAY_NUMBERS))
    for row_start, col_start, block in (
        partial_blocks.groupBy("top", "left")
        .applyInArrow(_sum_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        _get_block(gram, row_start, col_start).flat = np.frombuffer(block)
    return gram


def compute_principal_factor(returns: DataFrame) -> DataFrame:
    """Return each ticker's ``loading`` on the leading factor of standardised log returns, and the explained variance ratio.

    The loading vector has unit norm and a non-negative sum. Missing returns are set to zero after standardisation.
    """
    series = return_series(returns, "log_return").filter(
        F.array_min("values") < F.array_max("values")
    )
    series = materialize(series, "series")
    gram = _compute_gram_matrix(series)

    weights = np.zeros(DAY_NUMBERS)
    explained_share = 0.0
    if (trading_days := np.flatnonzero(gram.diagonal())).size:
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[np.ix_(trading_days, trading_days)], UPLO="L"
        )
        weights[trading_days] = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
        explained_share = float(eigenvalues[-1] / gram.trace())

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            days, matrix = _standardise_batch(batch)
            yield pa.record_batch(
                {"ticker": batch["ticker"], "loading": matrix @ weights[days]}
            )

    loadings = materialize(
        series.mapInArrow(compute_loadings, "ticker string, loading double"), "loadings"
    )
    sign = loadings.agg(F.when(F.sum("loading") < 0, -1).otherwise(1)).scalar()
    return loadings.withColumns(
        {"loading": sign * F.col("loading"), "explained_share": F.lit(explained_share)}
    )
