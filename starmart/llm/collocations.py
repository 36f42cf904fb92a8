"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Texts are cut into blocks.  Each block holds its words as codes of a dictionary of its own.  The dictionaries of
all blocks are added up, frequent entries get ids by falling frequency, and the blocks' codes become ids.  Two ids
next to each other are an entry of the next dictionary, so the same step turns words into pairs, and pairs that
share a word into triples.  Frequent ids are small: their pairs lie in a few square tiles of the table of all
pairs, which are counted by direct address; pairs elsewhere are sorted.

Everything is counted per language, a NULL one being ``und``.  NULL texts have no words.  Repeated rows count
again.  Ties are broken by count, then by the phrase's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import numbered, stored
from starmart.llm.text_arrays import text_column

#: Bytes of text in a block; a passage without any punctuation or line end is never cut.
BLOCK = 1 << 21
#: Ids on each side of a tile, and tiles on each side of the corner that may be counted by direct address.
TILE = 512
CORNER = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[9, 32]] = False

_BLOCKS = "block long, size long, codes binary, n array<long>"


def _blocks_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The texts' bytes in blocks that end where a piece does."""
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = ended.buffers()
    bounds = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    first = 0
    while first < len(data):
        last = min(first + BLOCK, len(data))
        while not _ENDS_PIECE[data[last - 1]]:
            last += 1
        yield _LOWER[data[first:last]]
        first = last


def coded_words(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each word's code, with -1 wherever a piece ends, and the words by code."""
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    begins, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = words.dictionary_encode()
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[begins]
    return np.insert(coded.indices.to_numpy(), np.flatnonzero(np.diff(piece)) + 1, -1), coded.dictionary


def coded_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair's code, and the left id, right id and count of every code.

    Pairs in well filled tiles are counted in one dense array, all others are sorted.
    """
    width = TILE * CORNER
    corner = (left < width) & (right < width)
    tile = np.where(corner, left // TILE * CORNER + right // TILE, 0)
    filled = np.bincount(tile[corner], minlength=CORNER * CORNER) * 2 >= TILE * TILE
    dense = corner & filled[tile]
    number = np.cumsum(filled) - 1
    cells = (number[tile[dense]] * TILE + left[dense] % TILE) * TILE + right[dense] % TILE
    counts = np.bincount(cells, minlength=1)
    used = np.flatnonzero(counts)
    at = np.flatnonzero(filled)[used // TILE**2] if len(cells) else used
    places = np.cumsum(counts > 0) - 1
    order = np.lexsort((right[~dense], left[~dense]))
    l, r = left[~dense][order], right[~dense][order]
    new = np.ones(len(l), bool)
    new[1:] = (l[1:] != l[:-1]) | (r[1:] != r[:-1])
    codes = np.empty(len(left), np.int64)
    codes[dense] = places[cells]
    codes[np.flatnonzero(~dense)[order]] = np.cumsum(new) - 1 + len(used)
    return (
        codes,
        np.concatenate([at // CORNER * TILE + used // TILE % TILE, l[new]]),
        np.concatenate([at % CORNER * TILE + used % TILE, r[new]]),
        np.concatenate([counts[used], np.diff(np.append(np.flatnonzero(new), len(l)))]),
    )


def _packed(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes, the lowest byte of all codes first: most codes are small."""
    return pa.compress(np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(raw: bytes, count: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(raw, 4 * count, "zstd"), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _one_list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of one language each, with their words."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, langs = text_column(batch.column(0)), batch.column(1)
            for lang in langs.unique():
                for data in _blocks_of(texts.filter(pc.equal(langs, lang))):
                    codes, words = coded_words(data)
                    counts = np.bincount(codes[codes >= 0], minlength=len(words))
                    row = [[block], [len(codes)], [_packed(codes)], _one_list(counts), [lang.as_py()], _one_list(words.cast(pa.string()))]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in row], ["block", "size", "codes", "n", "lang", "words"])
                    block += 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select("text", lang.alias("lang")).mapInArrow(coded, f"{_BLOCKS}, lang string, words array<string>")


def _paired(blocks: DataFrame, ids: DataFrame, with_codes: bool) -> DataFrame:
    """Blocks with the pairs of neighbouring ids, given the ids (block, code, id) of the blocks' codes.

    Only the counts are kept unless a further step needs the pairs' codes.
    """

    def paired(block: pa.Table, found: pa.Table) -> pa.Table:
        out = {name: [] for name in ("block", "size", "codes", "n", "lefts", "rights")}
        for row in block.to_pylist():
            codes = _unpacked(row["codes"], row["size"])
            id_of = np.full(codes.max(initial=-1) + 2, -1)  # the last one is for code -1
            id_of[found["code"].to_numpy()] = found["id"].to_numpy()
            symbols = id_of[codes]
            both = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
            if len(both):
                pairs = np.full(len(symbols), -1, "<i4")
                pairs[both], lefts, rights, n = coded_pairs(symbols[both], symbols[both + 1])
                pairs = pairs if with_codes else pairs[:0]
                for name, value in zip(out, (row["block"], len(pairs), _packed(pairs), n, lefts, rights)):
                    out[name].append(value)
        longs = pa.list_(pa.int64())
        return pa.table(out, pa.schema([("block", pa.int64()), ("size", pa.int64()), ("codes", pa.binary()), ("n", longs), ("lefts", longs), ("rights", longs)]))

    groups = blocks.select("block", "size", "codes").groupBy("block").cogroup(ids.groupBy("block"))
    return groups.applyInArrow(paired, f"{_BLOCKS}, lefts array<long>, rights array<long>")


def _ranked(totals: DataFrame, key: list[str]) -> DataFrame:
    """Give each entry (key, a) an id, the most frequent first."""
    ranked = numbered(totals.withColumn("rarity", -F.col("a")), [], ["rarity", *key])
    return stored(ranked.select(*key, "a", F.col("place").alias("id")), "phrase-ids")


def _frequent(entries: DataFrame, key: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """Entries (key, a, id) found at least ``least`` times in all blocks, and the ids of each block's codes."""
    total = F.sum("n").over(Window.partitionBy(*key))
    kept = stored(entries.select("block", "code", *key, total.alias("a")).where(F.col("a") >= least), "phrase-entries")
    ranked = _ranked(kept.groupBy(*key).agg(F.first("a").alias("a")), key)
    return ranked, kept.join(ranked.drop("a"), key).select("block", "code", "id")


def _exact_score(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 a^2 / (l r)) in integers of up to 38 digits."""
    wide = [c.cast("decimal(38,0)") for c in (a, l, r)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(38,0)"), wide[1] * wide[2])


def _scored(phrases: DataFrame) -> DataFrame:
    """Add the counts and the score of each phrase's weakest cut, the earliest of equally weak ones."""
    cuts = F.transform(
        F.arrays_zip("heads", "tails"), lambda cut, k: F.struct(_exact_score(F.col("a"), cut["heads"], cut["tails"]).alias("score"), k, cut["heads"].alias("l"), cut["tails"].alias("r"))
    )
    return phrases.withColumn("cut", F.array_min(cuts)).select("lang", "id", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for each phrase of 2 to ``longest`` words found at least ``least`` times.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` the language's words.  A phrase is
    left out if a longer one that holds it is found in at least ``share`` percent of its places.
    """
    blocks = stored(_word_blocks(docs), "word-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "n")).alias("code", "entry"))
    entries = entries.select("block", "code", "lang", F.col("entry.words").alias("word"), F.col("entry.n").alias("n"))
    sizes = entries.groupBy("lang").agg(F.sum("n").alias("n"))
    words, ids = _frequent(entries, ["lang", "word"], least)
    none = F.array().cast("array<long>")
    known = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", none.alias("heads"), none.alias("tails"))
    found, shorter = [], None
    for length in range(2, longest + 1):
        blocks = stored(_paired(blocks, ids, length < longest), "phrase-blocks")
        entries = blocks.select("block", F.posexplode(F.arrays_zip("lefts", "rights", "n")).alias("code", "entry"))
        entries = entries.select("block", "code", F.col("entry.lefts").alias("left"), F.col("entry.rights").alias("right"), F.col("entry.n").alias("n"))
        if length < longest:
            pairs, ids = _frequent(entries, ["left", "right"], least)
        else:
            pairs = _ranked(entries.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least), ["left", "right"])
        if shorter is not None:
            parts = pairs.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
            parts = parts.groupBy("id").agg(F.max("longer").alias("longer"))
            often = parts.join(shorter, "id").where(F.col("longer") * 100 >= F.col("a") * share)
            found.append(shorter.join(often.select("id"), "id", "left_anti"))
        first = known.select(F.col("id").alias("left"), "lang", "phrase", F.col("a").alias("head"), "heads")
        second = known.select(F.col("id").alias("right"), "last", F.col("a").alias("tail"), "tails")
        known = stored(
            pairs.join(first, "left").join(second, "right").select(
                "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
                F.concat("heads", F.array("head")).alias("heads"), F.concat(F.array("tail"), "tails").alias("tails"),
            ),
            "phrases",
        )
        shorter = _scored(known)
    result = shorter
    for kept in found:
        result = result.unionByName(kept)
    return result.drop("id").join(sizes, "lang")


def best_phrases(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """Each language's ``most`` phrases of highest score, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
