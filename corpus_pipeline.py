"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before kept, and its result is
written to the shared workspace before the next one reads it, so a stopped run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.decontamination import drop_contaminated
from matchlens.llm.line_dedup import drop_repeated_lines
from matchlens.llm.near_dedup import drop_near_duplicates
from matchlens.llm.packing import pack_documents, tokenizer_files
from matchlens.llm.quality import LEAST_WORDS, drop_low_quality
from matchlens.llm.tables import read_corpus_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that weighed quality votes reject."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one line of every group of similar lines, and drop documents with too few words left for the quality rules."""
    kept = drop_repeated_lines(docs, count_col=None)
    kept = kept.where(F.regexp_count("text", F.lit(r"[^\x09-\x0D ]+")) >= LEAST_WORDS)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item, or hold a shorter one of six or more whole."""
    return drop_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, *tokenizer_files())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
