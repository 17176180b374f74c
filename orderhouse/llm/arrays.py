"""NumPy steps that several operators take inside their tasks."""

from collections.abc import Iterator

import numpy as np


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slices_within(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes sum to ``limit`` at most. A larger item is its own run."""
    bounds = bounds_of(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start`` to ``start + size``, one range after the other."""
    bounds = bounds_of(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def starts_run(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it."""
    marks = np.ones(len(values), dtype=bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    return np.append(np.flatnonzero(starts_run(values)), len(values))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of non-negative 32-bit numbers, in order."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[starts_run(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences after one more value each, mixed as in SplitMix64."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + values
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)
