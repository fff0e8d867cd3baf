"""Rolling hashes over the bytes of one text, computed with whole-array NumPy steps."""

from __future__ import annotations

import numpy as np

GEAR = np.random.default_rng(7).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gear_hash(data: np.ndarray, window: int) -> np.ndarray:
    """Gear hash of the last ``window`` bytes at every position; ``window`` is a power of two.

    Doubling the covered width adds the hash of the bytes before it, shifted by
    that width, so the array is passed log2(window) times.
    """
    values, width = GEAR[data], 1
    while width < window:
        values[width:] = values[width:] + (values[:-width] << np.uint64(width))
        width *= 2
    return values


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every i with a full window."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans as sorted, disjoint, non-touching spans."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)]


def without_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """``data`` without the given disjoint, sorted spans."""
    edges = zip([0, *stops.tolist()], [*starts.tolist(), len(data)])
    return b"".join([data[a:b] for a, b in edges])
