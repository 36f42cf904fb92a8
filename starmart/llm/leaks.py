"""Benchmark decontamination: test items inside documents, by containment of word shingles.

Items are put in classes by their number of shingles.  A class keeps, of each item, its k smallest
shingle hashes; k is set by the class's largest size so that a document that holds the wanted share of
an item's shingles must hold one of these.  Documents of any length are then searched with a hash
join against that small table, and each candidate is verified on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

_GAP = r"[^\p{L}\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits, without punctuation; none for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), lambda w: w != "")


def _starts(words: Column, length: int) -> Column:
    n = F.size(words) - length + 1
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def shingles(words: Column, length: int) -> Column:
    """All runs of ``length`` words, each joined by blanks."""
    return F.transform(_starts(words, length), lambda i: F.array_join(F.slice(words, i, length), " "))


def shingle_hashes(words: Column, length: int) -> Column:
    """Hashes of the same runs, from one hash per word."""
    return F.transform(_starts(words, length), lambda i: F.xxhash64(F.slice(words, i, length)))


def item_sketches(items: DataFrame, share: float, length: int) -> DataFrame:
    """One row per kept hash: hash and item_id.  Size classes end at powers of two."""
    hashes = F.array_sort(F.array_distinct(shingle_hashes(F.col("words"), length)))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    # Of n shingles at most n - ceil(share * n) may be absent, so one more than these must meet.
    absent = largest - F.ceil(largest * share - 1e-9)
    return (
        items.select("item_id", hashes.alias("hashes"))
        .where(F.size("hashes") > 0)
        .select("item_id", F.explode(F.slice("hashes", 1, (absent + 1).cast("int"))).alias("hash"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, length: int = 5) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``share`` of the word shingles.

    Returns doc_id, item_id and containment, one row per pair.  Items under ``length`` words, and NULL
    texts on either side, match nothing.  Rows that share a doc_id or item_id count as one each: the
    highest containment is kept.  Other columns of both tables are ignored.
    """
    items = stored(items.select("item_id", plain_words(F.col("text")).alias("words")), "leak-items")
    sketches = stored(item_sketches(items, share, length), "leak-sketches")
    wanted = items.select("item_id", F.array_distinct(shingles(F.col("words"), length)).alias("wanted"))
    wanted = stored(wanted.where(F.size("wanted") > 0), "leak-shingles")
    # Only ids and hashes are joined with the sketches; the texts of what is found follow, each once per item.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    found = (
        docs.select("doc_id", "row", plain_words(F.col("text")).alias("words"))
        .select("doc_id", "row", F.explode(shingle_hashes(F.col("words"), length)).alias("hash"))
        .join(sketches, "hash")
        .select(F.col("doc_id").alias("found_id"), F.col("row").alias("found_row"), "item_id")
        .distinct()
    )
    found = docs.dropDuplicates(["doc_id", "row"]).join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("row") == F.col("found_row"))
    ).select("doc_id", "item_id", plain_words(F.col("text")).alias("words"))
    held = F.size(F.array_intersect("wanted", shingles(F.col("words"), length))) / F.size("wanted")
    return (
        found.join(wanted, "item_id")
        .select("doc_id", "item_id", held.alias("containment"))
        .where(F.col("containment") >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, length: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no test item; rows with a NULL doc_id stay."""
    return docs.join(find_leaks(docs, items, share, length).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns
    )
