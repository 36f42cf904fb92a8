"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch part is the two smallest hashes of a document's three-word runs, each run labelled with its
occurrence number, in the order in which they stand in the text.  Documents that share many runs in the
same order have some equal parts.  Short texts have few runs, of which one changed word spoils most, so
theirs have two words.  Documents with equal parts are candidates; two are near copies if an alignment
matches at least 80 % of the longer one's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import stored
from starmart.llm.text_arrays import PLAIN_WORD, bytes_and_offsets, hashed_words, mixed, row_groups, text_column, window_hashes

_PICKED = 2
#: Texts under the first number of words have parts from two-word runs alone, those up to the second from both.
_SHORT = 13, 20
_TILE = 256  # about as many texts of a group meet as many others in one call
_ORDER = np.random.RandomState(5).randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def labelled(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs with their occurrence number in their document mixed in, so that repeats differ."""
    own = runs ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(own)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return runs
    at = np.flatnonzero(np.isin(own, repeated))
    at = at[np.argsort(own[at], kind="stable")]
    new = np.concatenate([[True], own[at][1:] != own[at][:-1]])
    number = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    runs = runs.copy()
    runs[at] = np.where(number > 0, mixed(runs[at] + number.astype(np.uint64)), runs[at])
    return runs


def order_sketches(words: np.ndarray, firsts: np.ndarray, parts: int, length: int = 3) -> np.ndarray:
    """Sketch parts (documents x parts); zero for documents under ``length`` words."""
    runs, starts = window_hashes(words, firsts, length)
    counts = np.diff(starts)
    docs = np.arange(len(counts))
    owner = np.repeat(docs, counts)
    runs = labelled(runs, owner)
    # About eight hashes of a document lie below its limit; where too few do, all are taken.
    limits = np.repeat((2.0**64 * np.minimum(1.0, 8 / np.maximum(counts, 1)) * (1 - 2**-52)).astype(np.uint64), counts)
    keys = np.zeros((len(counts), parts), np.uint64)
    for part in range(parts):
        hashes = runs * _ORDER[part]
        at = np.flatnonzero(hashes <= limits)
        few = np.flatnonzero(np.bincount(owner[at], minlength=len(counts)) < np.minimum(counts, _PICKED))
        if len(few):
            at = np.unique(np.concatenate([at, *(np.arange(starts[d], starts[d + 1]) for d in few)]))
        by_hash = at[np.lexsort((hashes[at], owner[at]))]
        begin = np.searchsorted(owner[by_hash], docs)
        least = np.sort(by_hash[np.arange(len(by_hash)) - begin[owner[by_hash]] < _PICKED])
        place = np.arange(len(least)) - np.searchsorted(owner[least], docs)[owner[least]]
        for k in range(_PICKED):
            chosen = least[place == k]
            keys[owner[chosen], part] += runs[chosen] * _ORDER[-1 - k]
        keys[:, part] = np.where(counts > 0, mixed(keys[:, part] + np.uint64(part)), 0)
    return keys


def sketches_by_size(words: np.ndarray, firsts: np.ndarray, parts: int) -> np.ndarray:
    """Sketch parts from runs that suit each document's length.

    Near copies differ in length by a fifth at most, so two of them have at least half of the parts from
    runs of one length.
    """
    keys = order_sketches(words, firsts, parts)
    sizes = np.diff(firsts)
    short = sizes <= _SHORT[1]
    if short.any():
        own = order_sketches(words[np.repeat(short, sizes)], np.concatenate([[0], np.cumsum(sizes[short])]), parts, 2)
        both = sizes[short] >= _SHORT[0]
        own[both, : parts // 2] = keys[short][both, : parts // 2]
        keys[short] = own
    return keys


def matched_words(a: list[int], b: list[int], least: int) -> int:
    """Words that an alignment of ``a`` and ``b`` can match in order, if these are at least ``least``.

    Such an alignment leaves few words out, so only a band around the diagonal is looked at.  Columns
    are bits of an integer; a cleared bit is a place where the longest match grows.
    """
    over_a, over_b = len(a) - least, len(b) - least
    if over_a < 0 or over_b < 0:
        return 0
    found, low, width, bits = 0, 0, 0, 0
    step = max(64, over_a + over_b)
    for first in range(0, len(a), step):
        rows = a[first : first + step]
        new_low, high = max(low, min(len(b), first - over_a)), min(len(b), first + len(rows) + over_b)
        gone = min(new_low - low, width)
        found += gone - (bits & ((1 << gone) - 1)).bit_count()
        bits, width, low = bits >> gone, width - gone, new_low
        bits |= ((1 << (high - low - width)) - 1) << width
        width = high - low
        places: dict[int, int] = {}
        for k, word in enumerate(b[low:high]):
            places[word] = places.get(word, 0) | 1 << k
        full = (1 << width) - 1
        for word in rows:
            if hit := bits & places.get(word, 0):
                bits = ((bits + hit) | (bits - hit)) & full
    return found + width - bits.bit_count()


def are_near(a: np.ndarray, b: np.ndarray, share: float) -> bool:
    """Whether an alignment matches at least ``share`` of the longer document's words."""
    shorter, longer = sorted((len(a), len(b)))
    least = int(np.ceil(share * longer - 1e-9))
    if shorter < least:
        return False
    same = a[:shorter] == b[:shorter]
    head = shorter if same.all() else int(np.argmin(same))
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    same = a[::-1][:shorter] == b[::-1][:shorter]
    tail = shorter if same.all() else int(np.argmin(same))
    left = least - head - tail
    if left <= 0:
        return True
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    # What two texts have in common without regard to order bounds what an alignment can match.
    common = np.minimum(*(np.bincount(x % np.uint32(4096), minlength=4096) for x in (a, b))).sum()
    return common >= left and matched_words(a.tolist(), b.tolist(), left) >= left


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = bytes_and_offsets(pc.utf8_lower(texts))
    for first, last in row_groups(bounds):
        words, _, _, firsts = hashed_words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], PLAIN_WORD)
        yield first, last, words, firsts


def _verified(pairs: DataFrame, words: DataFrame, share: float) -> DataFrame:
    """The pairs (a, b) that an alignment confirms."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [
                are_near(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32), share)
                for a, b in zip(batch.column("words_a"), batch.column("words_b"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    a, b = (words.select(F.col("doc_id").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "words_a", "words_b").mapInArrow(confirm, "a long, b long")


def _class_links(tile: pa.Table, share: float) -> pa.Table:
    """Links (a, b) between classes of which texts in ``tile`` are near, enough to connect all of these.

    The tile's rows share one sketch part.  Two texts that also share an earlier part are left to that one.
    """
    tile = tile.combine_chunks()
    classes, blocks, n = (tile.column(c).to_numpy().copy() for c in ("class", "block", "n"))
    keys = np.stack(tile.column("keys").to_numpy())
    words = [np.frombuffer(w.as_buffer(), np.uint32) for w in tile.column("words")]
    earlier = keys[:, : int(np.argmax(keys[0] == tile.column("key")[0].as_py()))]
    across = tile.column("low")[0] != tile.column("high")[0]
    # What two texts have in common without regard to order, by the words' last bits, bounds what can match.
    counts = np.stack([np.bincount(w % np.uint32(1024), minlength=1024) for w in words]).astype(np.int16 if n.max() < 2**15 else np.int64)
    links = []
    for i in range(len(classes) - 1):
        rest = slice(i + 1, None)
        wanted = (classes[rest] != classes[i]) & (np.minimum(n[rest], n[i]) >= np.maximum(n[rest], n[i]) * share - 1e-6)
        if across:
            wanted &= blocks[rest] != blocks[i]
        at = np.flatnonzero(wanted) + i + 1
        at = at[(earlier[at] != earlier[i]).all(axis=1)]
        common = np.minimum(counts[at], counts[i]).sum(axis=1)
        for j in at[common >= np.maximum(n[at], n[i]) * share - 1e-6]:
            if classes[i] != classes[j] and are_near(words[i], words[j], share):
                links.append((classes[i], classes[j]))
                classes[classes == classes[j]] = classes[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame, share: float = 0.8, parts: int = 48) -> DataFrame:
    """Return doc_id and class_id, the smallest doc_id of its group of near copies, for every document.

    Words are runs of letters and digits without regard to case.  Equal word sequences form one text.
    In each group of candidates every text is first aligned with one of them.  Then all texts that these
    links leave in different classes are aligned with each other, so no candidate link is lost; the cost
    of that grows with the square of the texts that share a passage but are not near.  Documents without
    words, and NULL ids, are in no group.  Rows that share a doc_id count as one document.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, firsts in _words(text_column(batch.column("text"))):
                places = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
                sums = np.zeros((2, len(words) + 1), np.uint64)
                for row, seed in zip(sums, (11, 12)):
                    np.cumsum(mixed(words ^ mixed(places.astype(np.uint64) * _ORDER[seed])), out=row[1:])
                f1, f2 = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]).view(np.int64)
                keys = sketches_by_size(words, firsts, parts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:last], pa.array(np.diff(firsts)), pa.array(f1), pa.array(f2),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, parts, dtype=np.int32), pa.array(keys.ravel())),
                    ],
                    ["doc_id", "n", "f1", "f2", "keys"],
                )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(sketch, "doc_id long, n long, f1 long, f2 long, keys array<long>"), "sketches")
    worded = sketches.where("n > 0 AND doc_id IS NOT NULL")
    texts = worded.groupBy("f1", "f2").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    keyed = texts.select("id", "n", F.explode("keys").alias("key")).where("key <> 0")
    # Groups choose their first text by one of two orders: those with much the same texts mostly agree on it,
    # so that few pairs are aligned, and a poor choice in some groups is made good in others.
    groups = keyed.groupBy("key").agg(F.min_by("id", F.xxhash64("id", F.pmod("key", F.lit(2)))).alias("first"), F.count("*").alias("size"))
    members = stored(keyed.join(groups.where("size > 1").select("key", "first"), "key"), "members")

    wanted = members.select(F.col("id").alias("doc_id")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, firsts in _words(text_column(batch.column("text"))):
                short = (words >> np.uint64(32)).astype(np.uint32)
                packed = [short[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(packed, pa.binary())], ["doc_id", "words"])

    words = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(pack, "doc_id long, words binary"), "words")
    pairs = members.where("id <> first").select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")).distinct()
    links = stored(_verified(pairs, words, share), "near-links")

    classes = components(links)
    # The first text of a group has met all others.
    placed = members.where("id <> first").join(classes, members.id == classes.node, "left").select(
        "key", "id", F.coalesce("component", "id").alias("class")
    )
    split = placed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.count("*").alias("size"))
    split = split.where("least < most").select("key", F.ceil(F.col("size") / _TILE).alias("blocks"))
    # Large groups are cut into blocks, and every two blocks meet in a tile of their own.
    left = placed.join(split, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = left.select("key", "id", "class", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    left = left.join(texts.select("id", "n", "keys"), "id").join(words.select(F.col("doc_id").alias("id"), "words").dropDuplicates(["id"]), "id")
    more = left.groupBy("key", "low", "high").applyInArrow(lambda tile: _class_links(tile, share), "a long, b long")
    merged = components(more).select(F.col("node").alias("class_id"), "component")

    # Equal texts: their smallest id stands for them in the links.
    by_text = texts.select("f1", "f2", "id").join(classes, F.col("id") == F.col("node"), "left").select(
        "f1", "f2", F.coalesce("component", "id").alias("class_id")
    )
    by_text = by_text.join(merged, "class_id", "left").select("f1", "f2", F.coalesce("component", "class_id").alias("class_id"))
    found = worded.select("doc_id", "f1", "f2").join(by_text, ["f1", "f2"]).select("doc_id", "class_id")
    alone = sketches.where("n = 0 OR doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.unionByName(alone).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, share: float = 0.8, parts: int = 48) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; rows without an id stay.

    Of rows that share an id, the one with the smallest text stands for the document.
    """
    first = near_duplicates(docs, share, parts).where("doc_id = class_id").select("doc_id")
    row = F.struct(*docs.columns)
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.xxhash64(row))).alias("_row"))
    return kept.select("_row.*").unionByName(docs.where(F.col("doc_id").isNull()))
