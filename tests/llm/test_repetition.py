"""Quality measures against plain versions, on made-up texts."""

import random
from collections import Counter

import pyarrow as pa

from starmart.llm import jobs, repetition

SCHEMA = "doc_id long, text string, n_words long, source string"
BLANK = " \t\n\x0b\f\r"


def plain_measures(text):
    """All measures by their definitions, comparing every passage with every other."""
    words = "".join(" " if c in BLANK else c for c in text or "").split(" ")
    words = [w for w in words if w]
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= 5:
                covered.update(range(i, i + n))
                longest = max(longest, n)
    lines = (text or "").split("\n")
    repeated = sum(bool(line.strip(BLANK)) and line in lines[:k] for k, line in enumerate(lines))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, repeated, len(covered), longest


def made_up_texts():
    rng = random.Random(5)
    few = [" ".join(rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    passage = "one two three four five six seven"
    return [
        *few, None, "", " \n\t\n ", "é" * 3000, f"{passage}\n{passage}\nü | $ <b>\n\n\n x \n x\n x ", "a b a b", "same " * 80,
        " ".join(f"w{i}" for i in range(600)) + f" {passage} {passage}", "a\0b\x1cc d", "a b c d e", "a b c d e",
    ]


def test_measures_match_plain_version(spark, tmp_path):
    texts = made_up_texts()
    rows = [(None if i == 3 else i, t, 7, "s") for i, t in enumerate(texts)]
    rows.append(rows[0])
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, text, *_ in rows:
        n, *others, repeat_words, longest = plain_measures(text)
        failed = n < 10 or 100 * repeat_words > 20 * n
        expected[doc_id, n, *others, repeat_words, failed, not failed and longest <= max(10, n / 10), longest] += 1
    assert Counter(map(tuple, jobs.quality_rules(spark, str(tmp_path)).collect())) == expected


def test_long_text_is_measured_in_pieces(monkeypatch):
    texts = pa.array([" ".join(t for t in made_up_texts() if t), "x y", None], pa.large_string())
    whole = repetition.text_measures(repetition.text_column(texts))
    monkeypatch.setattr(repetition, "_PIECE", 50)
    pieces = repetition.text_measures(repetition.text_column(texts))
    assert {k: v.tolist() for k, v in whole.items()} == {k: v.tolist() for k, v in pieces.items()}


def test_one_long_loop_fails_a_text_that_repeats_little_else(spark):
    loop = "spam and eggs " * 50  # 150 of 1,000 words
    texts = [(1, " ".join(f"w{i}" for i in range(850)) + " " + loop), (2, " ".join(f"w{i}" for i in range(1000)))]
    found = repetition.measure(spark.createDataFrame(texts, "doc_id long, text string"))
    verdicts = found.select("doc_id", repetition.too_short_or_repetitive(), repetition.repeats_little()).collect()
    assert sorted(map(tuple, verdicts)) == [(1, False, False), (2, False, True)]


def test_no_documents(spark):
    assert repetition.measure(spark.createDataFrame([], SCHEMA)).collect() == []
