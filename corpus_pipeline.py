"""Turns a document table into packed training sequences.

Every stage takes ``(spark, docs, tables_dir)``; its result is written as
Parquet and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.minhash_dedup import drop_near_duplicates
from gridcast.llm.packing import pack_documents
from gridcast.llm.queries import PACKED_WITH, read_table, tokenizer_file
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.storage import stored
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that are more likely toxic than clean, by a model fitted on all labels."""
    scored = score_toxicity(docs, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), true_share=True)
    return scored.where(~F.col("toxic")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a document may end up empty, but stays."""
    return remove_repeated_passages(docs).select(*docs.columns)


def even_out_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more; ids repeat with them."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document in training sequences."""
    return pack_documents(docs, tokenizer_file(PACKED_WITH))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_copies),
    ("cut repeated passages", cut_repeats),
    ("even out sources", even_out_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
