"""Token ids in a binary format that gives any token without decoding its neighbours.

An id is cut into chunks of eight bits, lowest first.  Level k holds the k-th chunks of all ids that
have so many, with a bitmap that says which ids go on and a directory of the ones before each block of
the bitmap; the place of an id in the next level is its rank in the bitmap.

A file image holds whole documents.  Images are rows of a Parquet table, so any store that Spark
reaches will do; an image saved alone is a complete file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.pretokens import PreTokenizer
from starmart.llm.tables import new_folder
from starmart.llm.text_arrays import bytes_and_offsets, row_groups, text_column

_MAGIC = b"TOKLEVEL"
_BLOCK = 64  # bytes of bitmap for each entry of the directory
_REMEMBERED = 600_000  # parts of texts before a worker begins to forget the older ones
_ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)


def _section(array: np.ndarray) -> bytes:
    return np.int64(array.nbytes).tobytes() + array.tobytes()


def write_image(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """File image of documents: their ids (int64), where each begins and the end, and all token ids (uint32)."""
    parts = [_MAGIC, _section(doc_ids.astype("<i8")), _section(starts.astype("<i8"))]
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.concatenate([bitmap, np.zeros(-len(bitmap) % _BLOCK, np.uint8)])
        before = np.concatenate([[0], np.cumsum(_ONES[bitmap].reshape(-1, _BLOCK).sum(axis=1))])
        parts += [_section((rest & 255).astype(np.uint8)), _section(bitmap), _section(before.astype("<u4"))]
        rest = rest[more] >> 8
    return b"".join(parts)


class TokenImage:
    """Reads a file image."""

    def __init__(self, image: bytes):
        if image[:8] != _MAGIC:
            raise ValueError("not a token file image")
        sections, at = [], 8
        while at < len(image):
            size = int(np.frombuffer(image, "<i8", 1, at)[0])
            sections.append((at + 8, size))
            at += 8 + size
        read = lambda s, kind: np.frombuffer(image, kind, s[1] // np.dtype(kind).itemsize, s[0])
        self.doc_ids, self.starts = read(sections[0], "<i8"), read(sections[1], "<i8")
        self.levels = [
            (read(a, np.uint8), read(b, np.uint8), read(c, "<u4")) for a, b, c in zip(*(iter(sections[2:]),) * 3)
        ]

    def token(self, at: int) -> int:
        """The token id at one place, from one chunk, bit and count for each level."""
        value = shift = 0
        for chunks, bitmap, before in self.levels:
            value |= int(chunks[at]) << shift
            byte, bit = divmod(at, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // _BLOCK
            inside = _ONES[bitmap[block * _BLOCK : byte]].sum() + _ONES[bitmap[byte] & ((1 << bit) - 1)]
            at, shift = int(before[block]) + int(inside), shift + 8
        return value

    def tokens(self) -> np.ndarray:
        """All token ids in order."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[more] |= values << 8
            values = level
        return values


class _Encoded(dict):
    """Token ids of parts of texts, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer, pretokenizer = Tokenizer.from_str(vocabulary), PreTokenizer(vocabulary)
        self.parts, self._pretokens = pretokenizer.parts, pretokenizer.pretokens
        self._older: dict[str, bytes] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Add the parts of ``texts`` that are missing; those not met for long are forgotten."""
        if len(self) > _REMEMBERED:
            self._older = dict(self)
            self.clear()
        missing = set().union(*texts).difference(self)
        again = missing.intersection(self._older)
        self.update((part, self._older[part]) for part in again)
        new = [(part, self._pretokens(part) if part else []) for part in missing - again]
        pieces = {p for _, own in new for p in own}.difference(self)
        # Words with a blank before them stay apart in a text, so all of them are encoded as one.
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        for group in (words, *([p] for p in pieces.difference(words))):
            found = self._tokenizer.encode("".join(group), add_special_tokens=False)
            raw = np.array(found.ids, "<u4").tobytes()
            if len(group) == 1:
                self[group[0]] = raw
            elif group:
                bounds = (np.searchsorted(np.array(found.word_ids), np.arange(len(group) + 1)) * 4).tolist()
                self.update((word, raw[a:b]) for word, a, b in zip(group, bounds[:-1], bounds[1:]))
        self.update((part, b"".join(map(self.__getitem__, own))) for part, own in new if len(own) != 1)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoded:
    """The encoder of a worker process, which keeps what it has learned for later tasks."""
    return _Encoded(vocabulary)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, image_tokens: int = 1 << 18) -> None:
    """Encode every text, append ``end_id`` and write images of about ``image_tokens`` in doc_id order.

    The table has part, part_start (tokens before the image in its part), n_tokens and image; parts
    ascend with doc_id.  NULL text is empty, NULL ids come first, and rows that share an id are in text
    order.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(shared.value)
        doc_ids, bodies, held, written, part = [], [], 0, 0, 0
        end = np.uint32(end_id).tobytes()

        def image() -> pa.RecordBatch:
            starts = np.concatenate([[0], np.cumsum([len(b) // 4 for b in bodies])])
            raw = write_image(np.array(doc_ids, np.int64), starts, np.frombuffer(b"".join(bodies), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([written], pa.int64()), pa.array([held], pa.int64()), pa.array([raw], pa.binary())],
                ["part", "part_start", "n_tokens", "image"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            texts, ids = text_column(batch.column("text")), batch.column("doc_id").to_pylist()
            for first, last in row_groups(bytes_and_offsets(texts)[1]):
                split = [known.parts(t) for t in texts[first:last].to_pylist()]
                known.learn(split)
                for doc_id, own in zip(ids[first:last], split):
                    doc_ids.append(_NO_ID if doc_id is None else doc_id)
                    bodies.append(b"".join(map(known.__getitem__, own)) + end)
                    held += len(bodies[-1]) // 4
                    if held >= image_tokens:
                        yield image()
                        doc_ids, bodies, written, held = [], [], written + held, 0
        if bodies:
            yield image()

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, "part int, part_start long, n_tokens long, image binary")
        .write.parquet(path)
    )


_NO_ID = -(2**63)  # stands for NULL in an image


def read_documents(files: DataFrame) -> DataFrame:
    """Decode all images of a token table: doc_id, start (tokens before it in all files), n_tokens, ids_crc32."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, raw in zip(batch.column("start").to_pylist(), batch.column("image")):
                image = TokenImage(raw.as_py())
                ids, starts = image.tokens().astype("<u4"), image.starts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(image.doc_ids, mask=image.doc_ids == _NO_ID),
                        pa.array(starts[:-1] + start), pa.array(np.diff(starts)), pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = files.join(bases, "part").select((F.col("base") + F.col("part_start")).alias("start"), "image")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, vocabulary: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to ``path`` (by default a new shared folder) and read them back."""
    spark = docs.sparkSession
    path = path or new_folder(spark, "token-files")
    write_tokens(docs, vocabulary, path, end_id)
    return read_documents(spark.read.parquet(path))
