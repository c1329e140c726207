"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.embedding_dedup import near_duplicate_vectors
from gridcast.llm.language_id import identify_languages
from gridcast.llm.minhash_dedup import near_duplicate_groups
from gridcast.llm.packing import pack_documents
from gridcast.llm.quality import score_quality
from gridcast.llm.secrets import RULES, find_secrets
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.token_alignment import align_tokens
from gridcast.llm.toxicity import score_toxicity
from gridcast.llm.training_sample import fold
from gridcast.llm.vector_search import nearest_vectors
from gridcast.llm.whitening import whiten

COUNTED_WITH, PACKED_WITH, ALIGNED_WITH = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_fold(folds: int, number: int) -> Column:
    return F.coalesce(fold(folds) == number, F.lit(False))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(COUNTED_WITH), max_tokens=512)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(PACKED_WITH))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as counts and a digest."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(~_is_fold(4, 2)))
    return found.select("doc_id", _is_fold(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, docs, labels.where(~_is_fold(4, 2)))
    return scored.select("doc_id", _is_fold(4, 2).alias("held_out"), F.col("quality_score").alias("score"), F.col("good").cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, docs, labels.where(~_is_fold(5, 0)))
    return scored.select("doc_id", _is_fold(5, 0).alias("held_out"), F.col("toxic_score").alias("score"), F.col("toxic").cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources evened out: shares follow the square root of their sizes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual those matches are."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(COUNTED_WITH), tokenizer_file(ALIGNED_WITH), keep=_digest)
    links = F.col("n_groups").alias("n_links")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", links, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=4)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts and a digest of those that follow fixed rules."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*RULES)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
