"""Phrase mining against a plain version on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import collocations, jobs

SCHEMA = "doc_id long, text string, lang string, id long, a string, block long"


def plain_phrases(rows, most=2000):
    counts, sizes = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    wanted = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 10}
    out = []
    for (lang, words), a in wanted.items():
        if any(x == lang and len(longer) == 3 and words in (longer[:2], longer[1:]) and 100 * b >= 50 * a for (x, longer), b in wanted.items()):
            continue
        cuts = [(10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], sizes[lang]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= most:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return result


def made_up_rows(seed, documents):
    rng = random.Random(seed)
    words = [f"{'ßéT'[i % 3]}w{i}" for i in range(60)] + ["of", "the", "New York City", "a a a a", "Hot Dog"] * 4
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ","]) for _ in range(rng.randint(0, 120)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None])) for i in range(documents)]
    return [*rows, rows[0], (None, rows[1][1], "en"), (9000, None, "en"), (9001, "", "fr"), (9002, " ,. \n", "fr"), (9003, "one two " * 3000, "fr")]


@pytest.mark.parametrize("block, tile", [(1 << 22, 512), (300, 4)])
def test_phrases_match_plain_version(spark, tmp_path, monkeypatch, block, tile):
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "TILE", tile)
    rows = made_up_rows(block, 400)
    spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, jobs.word_collocations(spark, str(tmp_path)).collect()))
    assert found == plain_phrases(rows) and len(found) > 50


def test_pairs_are_counted_alike_in_tiles_and_sorted():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.2, 300_000) - 1, 10**12) for _ in range(2))
    codes, lefts, rights, counts = collocations.coded_pairs(left, right)
    assert (lefts[codes] == left).all() and (rights[codes] == right).all()
    assert dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_stay_exact_beyond_64_bits(spark):
    row = spark.range(1).select(collocations._exact_score(*[collocations.F.lit(v) for v in (3 * 10**14 + 1, 5 * 10**14, 7 * 10**14 + 3)])).first()
    assert row[0] == 10**6 * (3 * 10**14 + 1) ** 2 // (5 * 10**14 * (7 * 10**14 + 3))


def test_no_phrases(spark):
    assert collocations.best_phrases(collocations.mine_phrases(spark.createDataFrame([], SCHEMA))).collect() == []
