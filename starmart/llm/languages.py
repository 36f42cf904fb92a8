"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent runs of one to three letters, word borders included.  A
document gets the language whose profile is nearest to its own by out-of-place distance: the sum, over
the document's most frequent n-grams, of how far apart the two ranks are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_arrays import text_column

UNKNOWN = "und"
_BORDER = 1  # code of a word border; a letter's code is its code point plus 2


@cache
def _letter_codes() -> np.ndarray:
    return np.array([c + 2 if chr(c).isalpha() else _BORDER for c in range(0x110000)], np.int64)


def ngrams(text: str) -> np.ndarray:
    """All runs of one to three letters in lower-case ``text`` as integers, with word borders at their ends."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _letter_codes()[points]
    codes = codes[np.concatenate([[True], (codes[1:] != _BORDER) | (codes[:-1] != _BORDER)])]
    letter = codes != _BORDER
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    return np.concatenate([codes[letter], pairs, triples[letter[1:-1]]]) if letter.any() else codes[:0]


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    return values, np.bincount(at, np.concatenate([c for _, c in parts]), len(values)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    for batch in batches:
        texts = pc.utf8_lower(text_column(batch.column("text")))
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            found[lang].append(np.unique(ngrams(text.as_py()), return_counts=True))
            if len(found[lang]) > 500:
                found[lang] = [_summed(found[lang])]
    for lang, parts in found.items():
        values, counts = _summed(parts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(values), "gram": values, "n": counts})


def learn_profiles(examples: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, counted over all rows of ``examples``.

    ``examples`` has text and lang; rows with a NULL in either are skipped.  Only the profiles, ``size``
    rows for each language, reach the driver.
    """
    examples = examples.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = examples.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size)
    profiles = defaultdict(dict)
    for row in top.collect():
        profiles[row.lang][row["rank"]] = row.gram
    return {lang: np.array([p[r] for r in sorted(p)], np.int64) for lang, p in sorted(profiles.items())}


class ProfileIndex:
    """Nearest profile of single texts; texts without a letter, or without any profile to compare, get ``und``."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = 300):
        self.names, self.size = list(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.most = max(map(len, profiles.values()), default=0)
        # Ranks by language and n-gram; the last column is for n-grams in no profile.
        self.ranks = np.full((len(self.names), len(self.grams) + 1), 2 * self.most, np.int64)
        for row, profile in zip(self.ranks, profiles.values()):
            row[np.searchsorted(self.grams, profile)] = np.arange(len(profile))

    def nearest(self, text: str) -> tuple[str, float]:
        """Language and score (1 for identical rankings, 0 where no n-gram is shared) of lower-case text."""
        own = _ranked(ngrams(text), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        at[self.grams[at] != own] = len(self.grams)
        places = self.ranks[:, at]
        apart = np.where(places == 2 * self.most, self.most, np.minimum(np.abs(places - np.arange(len(own))), self.most)).sum(axis=1)
        best = int(np.argmin(apart))
        return self.names[best], 1 - float(apart[best]) / (self.most * len(own))

    def of_column(self, texts: pa.Array) -> list[tuple[str, float]]:
        return [self.nearest(text.as_py()) for text in pc.utf8_lower(text_column(texts))]


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Return doc_id, lang_pred and score for every row of ``docs``.

    Text that is NULL or has no letter gets ``und`` with score 0, and so does all text if there is no
    profile.  Equal distances go to the language that is first by name.  Only doc_id and text are read.
    """
    index = ProfileIndex(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.of_column(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text shares n-grams with a profile; a NULL in lang is filled with the nearest."""
    index = ProfileIndex(profiles)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([lang if score > 0 else None for lang, score in index.of_column(batch.column("text"))], pa.string())
            at = batch.schema.get_field_index("lang")
            filled = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at), found.cast(batch.column(at).type)))
            yield filled.filter(pc.is_valid(found))

    return docs.mapInArrow(select, docs.schema)
