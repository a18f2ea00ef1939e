"""Prepares a document corpus for training, stage by stage.

Every stage takes what its predecessor kept and passes on documents with the columns of
the ``documents`` table; the last one returns the tokens. Each stage's result is written
to the shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import bpe, corpus, decontaminate, language, line_dedup, near_dedup
from tidelake.llm.common import written


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes."""
    found = language.identify_language(docs, ~corpus.held_out())
    return found.where(~F.col("lang_rejected")).select(docs.columns)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.find_benchmark(docs, corpus.table(spark, folder, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_decode(docs, corpus.tokenizer_json())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("line de-duplication", first_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = corpus.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus_stage")
    return docs
