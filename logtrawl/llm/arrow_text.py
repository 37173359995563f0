"""Arrow batches of (key, text) rows as flat byte arrays, and word hashes over them.

Python tasks that work on whole texts read them here in bounded slices, so a
task's memory does not depend on how many rows an Arrow batch holds. Only a
single text longer than the slice size makes a slice larger.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
# Words end at a space or one of the control characters tab to carriage return.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, 9, 10, 11, 12, 13]] = False

_GAP = re.compile(rb"[\x20\t-\r]")
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_BYTE_CODES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class TextSlice:
    """Some rows: their keys, all text bytes one after another, and row bounds."""

    keys: pa.Array
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            yield raw[a:b]


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut batches of (key, text) into slices of at most ``max_bytes`` or one row.

    A null text counts as an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(1).cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(column))
            own = bounds[first : last + 1]
            yield TextSlice(batch.column(0).slice(first, last - first), data[own[0] : own[-1]], own - own[0])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    have = cache.get(base)
    if have is None or len(have) < n:
        step = SLICE_BYTES // 4 + 1  # not each slightly longer slice needs a new table
        have = np.full(-(-n // step) * step, base, np.uint64)
        have[0] = 1
        cache[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


@dataclass
class Words:
    """Word hashes of a slice; row ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_hashes(part: TextSlice, in_word: np.ndarray = IN_WORD) -> Words:
    """Hash each word, letters A-Z taken as lower case; ``in_word`` tells which bytes form words."""
    text = ASCII_LOWER[part.data]
    inside = in_word[text]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    filled = part.bounds[:-1][part.bounds[:-1] < part.bounds[1:]]
    before[filled] = False
    after[filled[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * _powers(_BASE, len(text)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(hashes, np.searchsorted(starts, part.bounds), starts, ends)


def word_runs(text: bytes, run_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The white-space-separated words of a text, in lists of about ``run_bytes``.

    So a very long text never becomes one list of words.
    """
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + run_bytes)
        end = gap.end() if gap else len(text)
        yield text[at:end].split()
        at = end


def split_rows(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The run of values of each row."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield values[a:b]


def gram_hashes(part: TextSlice, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on (across row bounds, too)."""
    n = len(part.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[part.data] * _powers(_BASE, n), out=sums[1:])
    if n < size:
        return np.zeros(0, np.uint64)
    return mix((sums[size:] - sums[: n - size + 1]) * _powers(pow(_BASE, -1, 1 << 64), n)[: n - size + 1])
