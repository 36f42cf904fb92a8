"""Quality rules: measures of each text, and a limit on what it repeats, found with suffix arrays.

Equal neighbours in a sorted list of a text's suffixes give its repeated passages: the longest common prefix of
each suffix with its neighbours is the deepest interval that holds it, and so the longest passage that starts
there and stands elsewhere too.  Passages inside longer ones add nothing to the union of all spans, so the
maximal ones are enough.  A text fails if that union takes too large a share of it, or if one passage does.

Suffix arrays of many texts are made at once; no symbol stands in two texts.  NULL texts and texts without words
count 0 everywhere and fail.  Repeated rows and NULL ids are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import WHITE_SPACE
from starmart.llm.text_arrays import ANY_WORD, bytes_and_offsets, hashed_words, mixed, row_groups, text_column

#: Words of the shortest passage that counts as repeated.
PASSAGE = 5
#: Texts with fewer words fail.
FEWEST_WORDS = 10
#: Largest share of a text's words in repeated passages, and in the longest passage.
LARGEST_SHARE = 0.2
LONGEST_SHARE = 0.1

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUED = np.zeros(256, bool)  # bytes of a character after its first
_CONTINUED[128:192] = True
_PIECE = 1 << 21


def sorted_suffixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of suffixes, ascending, and of each one's predecessor in sorted order, where ``least`` symbols may agree.

    Suffixes are sorted by their first symbol, then by twice as many each time; those that stand alone in their
    group are done.
    """
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    slots, starts, length = np.arange(n), order, 1
    keys, rank = rank[order], np.empty(n, np.int64)
    close = np.zeros(n, bool)
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[starts] = slots[new][np.cumsum(new) - 1]
        order[slots] = starts
        if length < least:
            close[:] = False
            close[slots[~new]] = True
        alone = new & np.append(new[1:], True)
        slots, starts = slots[~alone], starts[~alone]
        after = np.minimum(starts + length, n - 1)
        keys = rank[starts] * (n + 1) + np.where(starts + length < n, rank[after] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        starts, keys, length = starts[by_key], keys[by_key], length * 2
    places = np.flatnonzero(close)
    places = places[np.argsort(order[places])]
    return order[places], order[places - 1]


def repeated_lengths(symbols: np.ndarray, least: int = PASSAGE) -> np.ndarray:
    """Length of the longest passage from each position that also starts elsewhere; 0 if below ``least``.

    Going through the text in order, each common prefix is at most one symbol shorter than the one before, so all
    comparisons together take linear time.
    """
    starts, others = sorted_suffixes(symbols, least)
    text, n = memoryview(np.ascontiguousarray(symbols)), len(symbols)
    common = np.zeros(len(starts), np.int64)
    last, length = -2, 0
    for k, (i, j) in enumerate(zip(starts.tolist(), others.tolist())):
        length = length - 1 if i == last + 1 and length else 0
        end = n - max(i, j)
        while length < end and text[i + length] == text[j + length]:
            length += 1
        common[k], last = length, i
    found = np.zeros(n, np.int64)
    found[starts] = common
    np.maximum.at(found, others, common)
    found[found < least] = 0
    return found


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about 2 MB that cut no word, so that one long text needs no more memory than many short ones."""
    first = 0
    while first < len(data):
        last = min(first + _PIECE, len(data))
        while last < len(data) and ANY_WORD[data[last]]:
            last += 1
        yield first, last
        first = last


def repeated_line_count(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text, as arrays."""
    rows = len(texts)
    data, bounds = bytes_and_offsets(texts)
    out = {name: np.zeros(rows, np.int64) for name in MEASURES}
    words, counts = [], np.zeros(rows, np.int64)
    for first, last in _pieces(data, bounds):
        part = data[first:last]
        inside = np.clip(bounds - first, 0, last - first)
        hashes, _, _, firsts = hashed_words(part, inside)
        words.append(hashes)
        counts += np.diff(firsts)
        out["word_chars"] += _sums(ANY_WORD[part] & ~_CONTINUED[part], inside)
        out["n_symbols"] += _sums(_SYMBOL[part], inside)
    out["n_words"] = counts
    out["n_dup_lines"][:] = [repeated_line_count(t) for t in texts.to_pylist()]
    if not counts.any():
        return out
    text_of = np.repeat(np.arange(rows, dtype=np.uint64), counts)
    lengths = repeated_lengths(mixed(np.concatenate(words) + text_of * np.uint64(0x9E3779B97F4A7C15)))
    begins = np.flatnonzero(lengths)
    change = np.bincount(begins, minlength=len(lengths) + 1) - np.bincount(begins + lengths[begins], minlength=len(lengths) + 1)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    out["n_repeat_words"] = _sums(np.cumsum(change[:-1]) > 0, firsts)
    filled = np.flatnonzero(counts)
    out["longest_repeat"][filled] = np.maximum.reduceat(lengths, firsts[filled])
    return out


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, longest_repeat) of each document.

    Lengths of passages are in words.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch.column(1))
            for first, last in row_groups(bytes_and_offsets(texts)[1]):
                found = text_measures(texts[first:last])
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *map(pa.array, found.values())], ["doc_id", *found])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(measured, schema)


def too_short_or_repetitive() -> Column:
    """Whether a measured text has too few words or too large a share of repeated ones."""
    return (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * LARGEST_SHARE))


def repeats_little() -> Column:
    """Whether a measured text keeps within the limits on repeated passages."""
    return ~too_short_or_repetitive() & (F.col("longest_repeat") <= F.greatest(F.lit(2 * PASSAGE), F.col("n_words") * LONGEST_SHARE))
