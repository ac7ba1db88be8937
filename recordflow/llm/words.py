"""Words of whole texts and digests of word sequences, on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Digests are 64-bit and depend on the text alone, so
they agree between tasks, executors and runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: As LOWER, with ASCII punctuation and control bytes as spaces.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

_STEP, _MIX, _LAST = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))
_HEAD = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """The words of a column of texts, in order."""

    text: np.ndarray     # all texts as bytes, one after another
    offsets: np.ndarray  # where each text starts, and the end of the last
    start: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    first: np.ndarray    # each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without NULLs, and its offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def read_words(column, mapping: np.ndarray | None = None) -> Words:
    """Split every text into words, after replacing each byte by ``mapping``."""
    text, offsets = text_bytes(column)
    if mapping is not None:
        text = mapping[text]
    solid = np.zeros(len(text) + 2, dtype=bool)
    np.logical_not(SPACE[text], out=solid[1:-1])
    edge = np.zeros(len(text) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return Words(text, offsets, start, end, np.searchsorted(start, offsets))


def _mixed(x: np.ndarray) -> np.ndarray:
    x *= _MIX
    x ^= x >> np.uint64(32)
    x *= _LAST
    x ^= x >> np.uint64(29)
    return x


def word_digests(words: Words) -> np.ndarray:
    """A digest of each word, read eight bytes at a time."""
    padded = np.concatenate([words.text, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.text) + 1,), "<u8", padded, strides=(1,))
    size = words.end - words.start
    out = _mixed((size.astype(np.uint64) * _STEP) ^ (eight[words.start] & _HEAD[np.minimum(size, 8)]))
    at, longer = 8, np.flatnonzero(size > 8)
    while longer.size:
        rest = eight[words.start[longer] + at] & _HEAD[np.minimum(size[longer] - at, 8)]
        out[longer] = _mixed(out[longer] ^ rest)
        at += 8
        longer = longer[size[longer] > at]
    return out


def sequence_digests(digests: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest of every ``length`` consecutive words of one text, and its first word."""
    n = len(digests) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = digests[:n].copy()
    for i in range(1, length):
        out *= _STEP
        out += digests[i:n + i]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(length, n + length) <= last)
    return _mixed(out[at]), at
