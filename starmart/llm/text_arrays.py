"""Words of many texts at once, as numpy arrays of hashes over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.RandomState(20240229)
_BYTE_VALUES = _RANDOM.randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_WORD_FACTORS = _RANDOM.randint(1, 2**63, 64, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: Byte tables: True where a byte belongs to a word.
ANY_WORD = np.ones(256, bool)
ANY_WORD[[32, *range(9, 14)]] = False
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large-string array without NULLs (NULL becomes empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    return pc.fill_null(column.cast(pa.large_string()), "")


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_groups(bounds: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the begin and end of each word; no word crosses a text's end."""
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = ANY_WORD) -> tuple[np.ndarray, ...]:
    """Hash of every word, its begin and end, and each text's first word (with the total at the end)."""
    begins, ends = word_bounds(data, bounds, in_word)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * down[begins])
    return hashes, begins, ends, np.searchsorted(begins, bounds)


def window_hashes(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside one text, and each text's first run."""
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    total = len(words) - length + 1
    if total <= 0 or not starts[-1]:
        return np.empty(0, np.uint64), np.zeros(len(firsts), np.int64)
    runs = np.zeros(total, np.uint64)
    for k in range(length):
        runs += words[k : k + total] * _WORD_FACTORS[k]
    at = np.arange(starts[-1]) + np.repeat(firsts[:-1] - starts[:-1], counts)
    return mixed(runs[at]), starts
