"""Vectorized NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tokenizing and hashing a block takes roughly 40x its size in memory.
BLOCK_BYTES = 1 << 20


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, so they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's generator function to call ``release_memory`` once it is exhausted."""

    @wraps(task)
    def wrapper(*args: object) -> Iterator:
        yield from task(*args)
        release_memory()

    return wrapper


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges costing at most ``budget``, excluding each range's last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(costs)[:-1] // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in sorted order. Values must be in ``[0, 2 ** 31)``."""
    return np.divmod(
        np.unique_counts(left.astype(np.int64) << 32 | right).values, 1 << 32
    )


def byte_sizes(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column`` to bound a task's working memory."""
    for batch in batches:
        for start, stop in split_by_budget(byte_sizes(batch[column]), size):
            yield batch.slice(start, stop - start)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary array of the slices between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_pairs(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair, using the SplitMix64 constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the span covered."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span += step
    return hashes


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
