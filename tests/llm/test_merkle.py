"""The Merkle manifest against a plain version on made-up rows."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from starmart.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long, node string"


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return joined_hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root of a list of digests, and for each the runs that it meets on the way up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 16
            paths[leaf].append((place % 16, nodes[first : first + 16]))
        nodes = [joined_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    low = lambda s: s and s.translate({c: c + 32 for c in range(65, 91)})
    by_source = defaultdict(list)
    for doc_id, text, lang, source, n in rows:
        by_source[source].append((doc_id is not None, doc_id or 0, row_hash(doc_id, source, lang, n, text), row_hash(doc_id, source, lang, n, low(text))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(by_source[s])]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    out = Counter()
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for (known, doc_id, leaf, changed), path in zip(sorted(by_source[name]), paths):
            path = path + top
            node = changed if known and zlib.crc32(str(doc_id).encode()) % 5 == 0 else leaf
            for place, run in path:
                node = joined_hash(*run[:place], node, *run[place + 1 :])
            proof = joined_hash(*(d for place, run in path for i, d in enumerate(run) if i != place))
            out[doc_id if known else None, leaf, subroot, root, proof, node, node == root] += 1
    return out


@pytest.mark.parametrize("sizes", [[1], [2, 16], [17, 1, 256, 257], [4100, 3, 15] + [1] * 20])
def test_manifest_matches_plain_version(spark, tmp_path, sizes):
    rows = [
        (s * 10_000 + 7 * i, None if i % 50 == 3 else f"Text {i} é\n" * (i % 4), None if i % 9 == 0 else "en", None if s == 1 else f"s{s}", i if i % 11 else None)
        for s, size in enumerate(sizes)
        for i in range(size)
    ]
    if len(sizes) == 4:  # repeated rows, repeated ids and rows without one
        rows += [rows[5], rows[5], (rows[5][0], "other", "en", rows[5][3], 1), (None, "no id", None, "s0", None), (None, None, None, None, None)]
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(5)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(map(tuple, jobs.dataset_manifest(spark, str(tmp_path)).collect())) == plain_manifest(rows)


def test_manifest_of_nothing(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.dataset_manifest(spark, str(tmp_path)).collect() == []
