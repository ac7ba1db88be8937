"""Integer arrays as compact bytes, for shuffling many numbers in one row."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values as byte planes, least significant first.

    Planes that are zero throughout are left out, and even planes compress well.
    """
    planes = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8).T
    used = 8
    while used > 1 and not planes[used - 1].any():
        used -= 1
    return bytes([used]) + planes[:used].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values given to :func:`pack`."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned values by their differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def range_cuts(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal parts of the 64-bit numbers starts in ``ordered``, and its length."""
    width = (1 << 64) // ranges + 1
    edges = np.array([i * width for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(ordered, edges), [len(ordered)]])
