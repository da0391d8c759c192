"""64-bit hashes of words and word shingles, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A-Z hash like a-z; every other byte stands for
itself. Hashes depend only on the word, so they agree across tasks, machines
and runs. Texts are processed in slices of about a quarter of a megabyte, so memory stays
bounded however many or however long the texts of an Arrow batch are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
    values[65:91] = values[97:123]
    return values


_BYTE = _byte_values()
_EXACT = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    size = max(SLICE_BYTES, 1 << max(1, n - 1).bit_length())
    if size not in _POWERS:
        ups, downs = np.full(size, _BASE, _U64), np.full(size, _BASE_INVERSE, _U64)
        ups[0] = downs[0] = 1
        found = np.multiply.accumulate(ups), np.multiply.accumulate(downs)
        if size > SLICE_BYTES:  # tables for one giant text are not kept
            return found
        _POWERS[size] = found
    return _POWERS[size]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string array into slices: the first row, the slice's bytes, and each row's bounds in them.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and the bounds of each row's words among them."""
    if not len(data):
        return np.zeros(0, _U64), np.zeros(len(bounds), np.int64)
    space = _IS_SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    inner = bounds[1:-1]
    inner = inner[inner < len(data)]
    starts[inner] = ~space[inner]
    ends = ~space
    ends[:-1] &= space[1:]
    cut = inner[inner > 0] - 1
    ends[cut] = ~space[cut]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _powers(len(data))
    sums = np.empty(len(data) + 1, _U64)
    sums[0] = 0
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end + 1] - sums[start]) * down[start]), np.searchsorted(start, bounds)


def range_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the byte ranges from starts to ends; every byte stands for itself, also capitals."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_EXACT[data] * up[:len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` consecutive words; a shorter text is one run of all its words."""
    size = min(size, len(words))
    if size == 0:
        return words
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * _U64(_BASE)) + words[k:len(words) - size + 1 + k]
    return mix(out + _U64(size))
