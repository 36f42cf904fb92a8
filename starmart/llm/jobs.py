"""The corpus operators applied to the tables of a source folder.

Each job takes (spark, source_dir), reads whole tables and returns one row per document, vector or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import collocations, languages, leaks, line_runs, merkle, mixing, near_texts, near_vectors, personal, phrases, repetition, token_counts, token_files
from starmart.llm.pretokens import read_vocabulary

_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its five-word shingles they hold."""
    return leaks.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and the digest of what line dedup leaves of each document."""
    return line_runs.dedup_lines(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2, 3 takes from each document."""
    return mixing.mix(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def token_totals(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY))
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), vocabulary).withColumn(
        "over_limit", F.col("n_tokens") > 512
    )


def token_output(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return, from the files, each one's place, length and checksum."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY))
    return token_files.tokenize_to_files(_table(spark, source_dir, "documents"), vocabulary)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the ids, by checksum, is held out of the profiles."""
    docs = _table(spark, source_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = languages.learn_profiles(docs.where(~F.col("held_out")))
    return languages.predict_languages(docs, profiles).select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies of each document, and whether it is the one that stands for its class."""
    return near_texts.near_duplicates(_table(spark, source_dir, "documents")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of each embedding, and whether it stands for its component."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )


def repeated_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and the digest of what phrase dedup leaves of each document."""
    return phrases.dedup_phrases(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: rule spans by kind with their digest, and all spans in order."""
    docs = _table(spark, source_dir, "documents")
    found = personal.find_personal_data(docs, personal.fit_span_model(docs))
    spans = lambda column: F.filter(F.split(column, ","), lambda s: s != "")
    both = F.concat(spans("rules"), spans("added"))
    in_order = F.transform(
        F.array_sort(
            F.transform(
                both,
                lambda s: F.struct(
                    F.array_position(F.array(*map(F.lit, personal.KINDS)), F.split_part(s, F.lit(":"), F.lit(1))),
                    F.split_part(s, F.lit(":"), F.lit(2)).cast("long"),
                    s.alias("span"),
                ),
            )
        ),
        lambda s: s["span"],
    )
    counts = [F.regexp_count("rules", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2("rules", 256).alias("base_sha256"), F.array_join(in_order, ",").alias("spans"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of a Merkle manifest of all documents, and whether each document still leads to its root.

    One document in five, by checksum of its id, is checked with its capital letters A-Z lower-cased, as a
    test that changed texts are noticed.
    """
    docs = _table(spark, source_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, merkle.row_digest(*columns, lower))
    proved = merkle.prove(docs.withColumn("changed_leaf", changed), "changed_leaf")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.digest(merkle.siblings(F.col("path"))).alias("proof_sha256"),
        merkle.folded(F.coalesce("changed_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats in each document, and whether it passes the rules on repetition."""
    return repetition.measure(_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        repetition.too_short_or_repetitive().alias("base_failed"),
        repetition.repeats_little().alias("kept"),
        "longest_repeat",
    )


def word_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return collocations.best_phrases(collocations.mine_phrases(_table(spark, source_dir, "documents")))
