"""Find highly correlated return series with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

1. Hash each series to random-hyperplane signatures (Charikar, 2002). The expected fraction of matching bits
   between two series is ``1 - angle / pi``.
2. Bucket the series by bands of bits. As the market grows, bands get longer to keep buckets small, and more
   numerous to preserve recall.
3. Within each bucket, filter candidate pairs by their full signatures and trading-day overlap.
4. Compute the exact correlation of the remaining candidates, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.returns import MIN_RETURNS
from quotemill.models.series import (
    DAY_NUMBERS,
    Batch,
    as_matrix,
    correlate_rows,
    day_range,
    return_series,
    slices,
    varies,
)
from quotemill.operators.tiles import pair_tiles, tile_sides
from quotemill.scratch import materialize
from quotemill.workers import ship_with_tasks

ship_with_tasks(__name__)

# Each series is hashed twice: unclipped, to catch pairs that share a large jump, and with outliers clipped, to
# catch pairs where one series jumps on a day that is missing from the other.
_NUM_VIEWS = 2
_VIEW_BITS = 512
_CLIP_LIMIT = 3.0
_BUCKET_ROWS = 256
# Probability that a pair exactly at the thresholds shares no bucket. It is far lower for more similar pairs.
_MISS_PROBABILITY = 0.03
# Tolerance of the candidate filter, in standard errors of the fraction of matching bits.
_SCREEN_MARGIN = 3.0


def _bit_collision_probability(cosine: np.ndarray | float) -> np.ndarray | float:
    return 1 - np.arccos(cosine) / math.pi


def _build_centred_views(matrix: np.ndarray) -> Iterator[np.ndarray]:
    limit = _CLIP_LIMIT * np.nanmean(np.abs(matrix), axis=1, keepdims=True)
    for view in (matrix, np.clip(matrix, -limit, limit)):
        yield np.nan_to_num(view - np.nanmean(view, axis=1, keepdims=True)).astype(
            np.float32
        )


def _unpack_signatures(batch: Batch) -> np.ndarray:
    packed = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint8)
    return np.unpackbits(packed).reshape(batch.num_rows, _NUM_VIEWS * _VIEW_BITS)


def _build_traded_day_bitmap(batch: Batch) -> np.ndarray:
    """Build a bitmap with one bit per series and day, packed into 64-bit words."""
    bitmap = np.zeros((batch.num_rows, 8 * math.ceil(DAY_NUMBERS / 64)), dtype=np.uint8)
    for row, (start, traded) in enumerate(
        zip(batch["first_byte"].to_pylist(), batch["traded"].to_pylist())
    ):
        bitmap[row, start : start + len(traded)] = np.frombuffer(traded, dtype=np.uint8)
    return bitmap.view(np.uint64)


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the LSH search. ``bands`` holds each band's bit positions in the signature."""

    min_correlation: float
    min_overlap: float
    bands: np.ndarray
    seed: int

    @classmethod
    def sized_for(
        cls, num_tickers: int, min_correlation: float, min_overlap: float, seed: int
    ) -> "_Search":
        bits_per_band = math.ceil(math.log2(max(num_tickers / _BUCKET_ROWS, 2)))
        # Days present in only one of the two series widen the angle between them.
        collision_probability = (
            _bit_collision_probability(min_correlation * min_overlap) ** bits_per_band
        )
        bands_per_view = math.ceil(
            -math.log(_MISS_PROBABILITY) / collision_probability / _NUM_VIEWS
        )
        rng = np.random.default_rng(seed)
        bands = [
            view * _VIEW_BITS + rng.choice(_VIEW_BITS, bits_per_band, replace=False)
            for _ in range(bands_per_view)
            for view in range(_NUM_VIEWS)
        ]
        return cls(min_correlation, min_overlap, np.array(bands), seed)

    def _buckets(self, bits: np.ndarray, bands: np.ndarray) -> np.ndarray:
        return bits[:, bands] @ (1 << np.arange(bands.shape[-1]))

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(self.seed).standard_normal(
            (_NUM_VIEWS, DAY_NUMBERS, _VIEW_BITS), np.float32
        )
        for batch in slices(batches):
            axis = day_range(batch)
            matrix = as_matrix(batch, axis)
            view_bits = [
                view @ normals > 0
                for view, normals in zip(
                    _build_centred_views(matrix), planes[:, axis.start : axis.stop]
                )
            ]
            bits = np.hstack(view_bits)
            traded = np.packbits(
                np.pad(~np.isnan(matrix), ((0, 0), (axis.start, 0))), axis=1
            )
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "signature": [row.tobytes() for row in np.packbits(bits, axis=1)],
                    "first_byte": (traded != 0).argmax(axis=1),
                    "traded": [row.tobytes().strip(b"\0") for row in traded],
                    "buckets": list(self._buckets(bits, self.bands)),
                }
            )

    def _looks_alike(
        self, agreement: np.ndarray, overlap: np.ndarray | float
    ) -> np.ndarray:
        expected = _bit_collision_probability(self.min_correlation * overlap)
        return agreement >= expected - _SCREEN_MARGIN * np.sqrt(
            expected * (1 - expected) / _VIEW_BITS
        )

    def screen(self, tile: pa.Table) -> pa.Table:
        left, right = tile_sides(tile)
        bits_a = _unpack_signatures(left)
        bits_b = _unpack_signatures(right)
        signs_a, signs_b = (
            np.hsplit(2 * bits.astype(np.float32) - 1, _NUM_VIEWS)
            for bits in (bits_a, bits_b)
        )
        agreement = 0.5 + np.maximum.reduce(
            [x @ y.T for x, y in zip(signs_a, signs_b)]
        ) / (2 * _VIEW_BITS)
        is_similar = self._looks_alike(agreement, self.min_overlap)
        a, b = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)

        # Deduplicate across bands: emit a pair only from the first band in which it collides.
        prior_bands = self.bands[: tile["band"][0].as_py()]
        for buckets_a, buckets_b in zip(
            self._buckets(bits_a, prior_bands).T, self._buckets(bits_b, prior_bands).T
        ):
            is_new = buckets_a[a] != buckets_b[b]
            a, b = a[is_new], b[is_new]

        days_a = _build_traded_day_bitmap(left)
        days_b = _build_traded_day_bitmap(right)
        shared_days = sum(
            np.bitwise_count(x[a] & y[b]).astype(int)
            for x, y in zip(days_a.T, days_b.T)
        )
        size_a = np.bitwise_count(days_a).sum(axis=1)[a]
        size_b = np.bitwise_count(days_b).sum(axis=1)[b]
        mask = shared_days / np.maximum(size_a, size_b) >= self.min_overlap
        mask &= self._looks_alike(
            agreement[a, b], shared_days / np.sqrt(size_a * size_b)
        )
        return pa.table(
            {
                "ticker": left["ticker"].take(a[mask]),
                "other_ticker": right["ticker"].take(b[mask]),
            }
        )


def _correlate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs in slices(batches):
        axis = day_range(pairs)
        shared_days, corr = correlate_rows(
            as_matrix(pairs, axis), as_matrix(pairs, axis, "other_")
        )
        pair_info = pairs.select(["ticker", "other_ticker", "most_days"])
        yield pair_info.append_column(
            "shared_days", pa.array(shared_days)
        ).append_column("correlation", pa.array(corr))


def find_correlated_tickers(
    returns: DataFrame,
    min_correlation: float = 0.9,
    min_overlap: float = 0.8,
    seed: int = 1,
) -> DataFrame:
    """Find ticker pairs whose correlation over their shared days is at least ``min_correlation``.

    Shared days must cover at least ``min_overlap`` of each series. The search is approximate and may miss a few pairs.
    """
    series = materialize(
        return_series(returns, "simple_return").filter(varies()).drop("last_date"),
        "series",
    )
    search = _Search.sized_for(series.count(), min_correlation, min_overlap, seed)

    signature_schema = "ticker string, signature binary, first_byte long, traded binary, buckets array<long>"
    signatures = materialize(
        series.mapInArrow(search.sign, signature_schema), "signatures"
    )
    banded = signatures.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).drop("buckets")
    candidates = pair_tiles(banded, ["band", "bucket"]).applyInArrow(
        lambda tile: search.screen(tile), "ticker string, other_ticker string"
    )

    correlation_schema = "ticker string, other_ticker string, most_days int, shared_days long, correlation double"
    shared_days = F.col("shared_days")
    return (
        candidates.join(series, "ticker")
        .join(
            series.toDF(*[f"other_{column}" for column in series.columns]),
            "other_ticker",
        )
        .withColumn(
            "most_days", F.greatest(F.array_size("days"), F.array_size("other_days"))
        )
        .mapInArrow(_correlate_pairs, correlation_schema)
        .filter(
            (shared_days >= MIN_RETURNS)
            & (shared_days / F.col("most_days") >= min_overlap)
        )
        .filter(F.col("correlation").between(min_correlation, 1.0))
        .select(
            F.least("ticker", "other_ticker").alias("ticker_a"),
            F.greatest("ticker", "other_ticker").alias("ticker_b"),
            shared_days,
            "correlation",
        )
    )
