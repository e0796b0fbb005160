"""Golomb-Rice coding of sorted 64-bit numbers: near the smallest size for random fingerprints."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """(bits per remainder, code) of ascending unsigned 64-bit ``values``.

    Gaps between neighbours are split into a remainder of fixed width and a
    quotient in unary; the unary part follows the remainders.
    """
    if not len(values):
        return 0, b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(np.log2(float(values[-1]) / len(values) + 1)))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    shifts = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel()
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    return width, np.packbits(np.concatenate([remainders, unary])).tobytes()


def decode(count: int, width: int, code: bytes) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    weights = np.uint64(1) << np.arange(width, dtype=np.uint64)
    remainders = (bits[: count * width].reshape(count, width) * weights).sum(axis=1, dtype=np.uint64)
    ends = np.flatnonzero(bits[count * width :])[:count]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    return np.cumsum((quotients << np.uint64(width)) + remainders, dtype=np.uint64)
