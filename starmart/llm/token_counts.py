"""Token counts of a byte-level BPE vocabulary by rank-synchronous merging of arrays.

All pre-tokens not seen before are laid out as one ragged array of symbols.  In each round every
pre-token applies its own lowest-ranked pair at all places at once; the symbols left at the end are
its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.pretokens import PreTokenizer
from starmart.llm.text_arrays import bytes_and_offsets, row_groups, text_column

_NO_RANK = np.iinfo(np.int64).max
_TABLE_BITS = 18
#: Counts a task remembers at most; then it forgets them all and goes on, with the same results.
_REMEMBERED = 1_000_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class PairRanks:
    """Merge ranks of a vocabulary, looked up for whole arrays of pairs."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids = model["vocab"]
        self.byte_ids = np.array([ids[c] for c in _byte_letters()], np.int64)
        self.size = max(ids.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self._joined = np.array([ids[a + b] for a, b in merges], np.int64)
        # Hash tables of pair and rank; where pairs meet in a slot, all but one go to the next table.
        self._tables = []
        rest = np.arange(len(pairs))
        while len(rest):
            keys, ranks = np.full(1 << _TABLE_BITS, -1), np.full(1 << _TABLE_BITS, _NO_RANK)
            more = np.zeros(1 << _TABLE_BITS, bool)
            slots = self._slots(pairs[rest], len(self._tables))
            keys[slots], ranks[slots] = pairs[rest], rest
            left = keys[slots] != pairs[rest]
            more[slots[left]] = True
            self._tables.append((keys, ranks, more))
            rest = rest[left]

    @staticmethod
    def _slots(pairs: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * table + 1)) % 2**64)
        return ((pairs.astype(np.uint64) * factor) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        slots = self._slots(pairs, 0)
        keys, ranks, more = self._tables[0]
        found = np.where(keys[slots] == pairs, ranks[slots], _NO_RANK)
        rest = np.flatnonzero(more[slots] & (found == _NO_RANK))
        for table, (keys, ranks, more) in enumerate(self._tables[1:], 1):
            slots = self._slots(pairs[rest], table)
            found[rest] = np.where(keys[slots] == pairs[rest], ranks[slots], _NO_RANK)
            rest = rest[more[slots] & (found[rest] == _NO_RANK)]
        return found

    def count(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece (none is empty)."""
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            same = owner[:-1] == owner[1:]
            ranks = np.full(len(symbols), _NO_RANK)  # of the pair that begins here
            ranks[:-1][same] = self.ranks(symbols[:-1][same], symbols[1:][same])
            firsts = np.flatnonzero(np.concatenate([[True], ~same]))
            lowest = np.minimum.reduceat(ranks, firsts)
            sizes = np.diff(np.append(firsts, len(symbols)))
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            # In a run like "aaa" pairs overlap: from its begin, every other one counts.
            at = np.flatnonzero(merge)
            run = np.cumsum(np.concatenate([[True], np.diff(at) != 1])[: len(at)]) - 1
            begins = at[np.flatnonzero(np.concatenate([[True], np.diff(run) != 0])[: len(at)])]
            at = at[(at - begins[run]) % 2 == 0] if len(at) else at
            symbols[at] = self._joined[ranks[at]]
            stay = np.repeat(lowest != _NO_RANK, sizes)  # pieces without a pair are done
            stay[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols, owner = symbols[stay], owner[stay]
        return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens of every text, without added begin or end tokens.

    ``vocabulary`` is the text of a byte-level BPE file of the tokenizers library.  Special strings that
    occur in a text count as one token each; NULL counts as empty.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, pairs = PreTokenizer(shared.value), PairRanks(shared.value)
        none = {"": 0} | dict.fromkeys(splitter.special, 1)
        known = dict(none)
        for batch in batches:
            texts = text_column(batch.column("text"))
            _, bounds = bytes_and_offsets(texts)
            totals = []
            for first, last in row_groups(bounds):
                parts = [splitter.parts(t) for t in texts[first:last].to_pylist()]
                if len(known) > _REMEMBERED:
                    known = dict(none)
                new = [(part, splitter.pretokens(part)) for part in set().union(*parts).difference(known)]
                pieces = list({p for _, own in new for p in own}.difference(known))
                known.update(zip(pieces, pairs.count(pieces).tolist()))
                known.update((part, sum(map(known.__getitem__, own))) for part, own in new if len(own) > 1)
                totals += [sum(map(known.__getitem__, own)) for own in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
