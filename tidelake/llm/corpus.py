"""Corpus jobs over a folder of landed tables: ``(spark, folder) -> DataFrame``.

Each job applies one operator to a whole table and returns one row per document, page
or vector with counts and digests of what the operator made of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import bpe, collocations, decontaminate, language, line_dedup, near_dedup, pages, passages, quality, reshard, secret_scan, vectors

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of the others."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(docs, ~held_out(), keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, table(spark, folder, "benchmark"), keep_text=False)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return bpe.encode_decode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json(), digests=True)


def even_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents moved from shards by source, which are uneven, to shards of equal bytes."""
    docs = table(spark, folder, "documents")
    old = F.crc32("source") % shards
    return reshard.reshard(docs.select("doc_id", "text", "source"), old, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets found in every document."""
    return secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word sequences."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95."""
    return vectors.similar_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses because a string of 400 bytes around them occurs elsewhere."""
    return passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), digests=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is long, varied and usual enough to keep."""
    return quality.judge_quality(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
