"""Substring dedup with repeated-phrase automata.

A phrase is a run of consecutive words.  Documents are dealt into blocks of ascending doc_id.  Every
block sends the hashes of its phrases, each once, to the buckets of the hash range; a bucket tells each
block which of its phrases an earlier block holds.  With these, a block confirms the passages that
recur, compiles them into Aho-Corasick automata, one for each shard of its text, and streams the
shard's documents through it to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import shuffle_partitions
from starmart.llm.text_arrays import bytes_and_offsets, hashed_words, row_groups, text_column, window_hashes

_BLOCK_BYTES = 8 << 20
_LAST = 2**63 - 1  # stands for a NULL id


def _packed(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted hashes as their two high bytes, which compress well, and their six low ones."""
    return (hashes >> np.uint64(48)).astype("<u2").tobytes(), hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(high: bytes, low: bytes) -> np.ndarray:
    wide = np.zeros((len(high) // 2, 8), np.uint8)
    wide[:, :6] = np.frombuffer(low, np.uint8).reshape(-1, 6)
    wide[:, 6:] = np.frombuffer(high, np.uint8).reshape(-1, 2)
    return wide.view("<u8").ravel()


def seen_earlier(rows: list[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For rows of a block and its sorted hashes: the hashes of each block that a smaller block has too."""
    rows = sorted(rows, key=lambda r: r[0])
    hashes = np.concatenate([h for _, h in rows])
    blocks = np.repeat(np.array([b for b, _ in rows]), [len(h) for _, h in rows])
    order = np.argsort(hashes, kind="stable")  # rows are sorted runs, which a stable sort merges
    hashes, blocks = hashes[order], blocks[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    later = blocks > blocks[np.flatnonzero(new)][np.cumsum(new) - 1]
    hashes, blocks = hashes[later], blocks[later]
    return {int(b): np.unique(hashes[blocks == b]) for b in np.unique(blocks)}


def locate(words: np.ndarray, firsts: np.ndarray, holders: np.ndarray, starts: np.ndarray, ranks: np.ndarray, length: int) -> np.ndarray:
    """Words of a shard's documents that recurring passages cover.

    ``holders`` has, for each phrase, the rank of the first document that holds it, and ``ranks`` the
    documents' own.  Passages are maximal runs of phrases with an earlier holder.  Each is one pattern,
    which counts in every document after the last of its phrases' first holders.
    """
    owner = np.repeat(np.arange(len(ranks)), np.diff(starts))
    recurs = holders < ranks[owner]
    covered = np.zeros(len(words) + 1, np.int64)
    if not recurs.any():
        return covered[:-1] > 0
    joined = recurs[1:] & recurs[:-1] & (owner[1:] == owner[:-1])
    begins = np.flatnonzero(recurs & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(recurs & ~np.concatenate([joined, [False]]))
    numbers = (words >> np.uint64(32)).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    at = firsts[owner[begins]] + begins - starts[owner[begins]]  # the passage's first word
    sizes = ends - begins + length
    after = np.maximum.reduceat(np.where(recurs, holders, -1), begins) if len(begins) else begins
    for first, size, last_holder in zip(at.tolist(), sizes.tolist(), after.tolist()):
        automaton.add_word(tuple(numbers[first : first + size]), (size, last_holder))
    automaton.make_automaton()
    for doc in range(len(ranks)):
        first, rank = int(firsts[doc]), ranks[doc]
        for end, (size, last_holder) in automaton.iter(tuple(numbers[first : firsts[doc + 1]])):
            if last_holder < rank:
                covered[first + end - size + 1] += 1
                covered[first + end + 1] -= 1
    return np.cumsum(covered)[:-1] > 0


def dedup_phrases(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every run of ``length`` words that a document with a smaller id holds too.

    Words are separated by ASCII white space and compared unchanged; runs are judged on the texts as
    given.  Returns doc_id, n_words, n_removed and kept_sha256 (of the words left, joined by one blank)
    per row of ``docs``.  NULL text has no words; rows with a NULL doc_id come last; rows that share an id
    don't remove each other's words.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float(_LAST))).alias("place"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(shuffle_partitions(spark), size // _BLOCK_BYTES + 1)
    edges = docs.approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if size else []
    splits = [-float("inf"), *sorted(set(edges)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    docs = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(docs)
    docs = docs.select("doc_id", "text", F.col("part").cast("int").alias("block"))
    bucket_width = 2**64 // blocks + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([b * bucket_width for b in range(1, blocks)], np.uint64)
        for batch in batches:
            data, bounds = bytes_and_offsets(text_column(batch.column("text")))
            of_doc = batch.column("block").to_numpy()
            for top, bottom in row_groups(bounds, _BLOCK_BYTES):
                found: dict[int, list[np.ndarray]] = {}
                for first, last in row_groups(bounds[top : bottom + 1]):
                    own_bounds = bounds[top + first : top + last + 1]
                    words, _, _, firsts = hashed_words(data[own_bounds[0] : own_bounds[-1]], own_bounds - own_bounds[0])
                    phrases, starts = window_hashes(words, firsts, length)
                    own = np.repeat(of_doc[top + first : top + last], np.diff(starts))
                    for block in np.unique(own):
                        found.setdefault(int(block), []).append(phrases[own == block])
                rows = []
                for block, parts in found.items():
                    hashes = np.unique(np.concatenate(parts))
                    for bucket, part in enumerate(np.split(hashes, np.searchsorted(hashes, limits))):
                        if len(part):
                            rows.append((bucket, block, *_packed(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["bucket", "block", "high", "low"],
                )

    def answer(table: pa.Table) -> pa.Table:
        rows = [(b, _unpacked(h, l)) for b, h, l in zip(*(table.column(c).to_pylist() for c in ("block", "high", "low")))]
        packed = [(block, *_packed(hashes)) for block, hashes in seen_earlier(rows).items()]
        return pa.table(
            [pa.array([r[k] for r in packed], kind) for k, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))],
            names=["block", "high", "low"],
        )

    def remove(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc_id")  # NULLs last
        known = [_unpacked(h, l) for h, l in zip(earlier.column("high").to_pylist(), earlier.column("low").to_pylist())]
        known = np.sort(np.concatenate([*known, np.empty(0, np.uint64)]))
        ids = texts.column("doc_id").fill_null(_LAST).to_numpy()
        ranks = np.searchsorted(np.unique(ids), ids)  # equal for rows that share an id
        column = text_column(texts.column("text"))
        data, bounds = bytes_and_offsets(column)
        shards = []
        for first, last in row_groups(bounds):
            words, _, _, firsts = hashed_words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            shards.append((first, last, words, firsts, *window_hashes(words, firsts, length)))
        phrases = np.concatenate([s[4] for s in shards] + [np.empty(0, np.uint64)])
        owner = np.concatenate([np.repeat(ranks[s[0] : s[1]], np.diff(s[5])) for s in shards] + [ranks[:0]])
        order = np.argsort(phrases, kind="stable")
        new = np.concatenate([[True], phrases[order][1:] != phrases[order][:-1]])[: len(order)]
        holders = np.empty(len(phrases), np.int64)
        holders[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        if len(known):
            holders[known[np.minimum(np.searchsorted(known, phrases), len(known) - 1)] == phrases] = -1
        counts, removed, sums, done = [], [], [], 0
        for first, last, words, firsts, own, starts in shards:
            gone = locate(words, firsts, holders[done : done + len(own)], starts, ranks[first:last], length)
            done += len(own)
            for row, a, b in zip(range(first, last), firsts[:-1], firsts[1:]):
                left = data[bounds[row] : bounds[row + 1]].tobytes().split()
                counts.append(len(left))
                removed.append(int(gone[a:b].sum()))
                if removed[-1]:
                    left = [left[k] for k in np.flatnonzero(~gone[a:b])]
                sums.append(hashlib.sha256(b" ".join(left)).hexdigest())
        return pa.table(
            [texts.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )

    sent = docs.mapInArrow(send, "bucket int, block int, high binary, low binary")
    earlier = sent.groupBy("bucket").applyInArrow(answer, "block int, high binary, low binary")
    return (
        docs.groupBy("block")
        .cogroup(earlier.groupBy("block"))
        .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    )
