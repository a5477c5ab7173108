"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    embeddings,
    lexical_search,
    packing,
    personal_data,
    ppm,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from ledgerlens.llm.common import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles differ in 2 bits at most."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's tokens under the unigram model of the multilingual vocabulary."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")).withColumnRenamed("id", "doc_id")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary, decode it again and return digests of both."""
    docs = _table(spark, tables_dir, "documents")
    return bpe.round_trip(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")).withColumnRenamed("id", "doc_id")


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a language model learnt from nine tenths of the corpus."""
    docs = _table(spark, tables_dir, "documents")
    return ppm.score(docs, ppm.held_out(F.col("doc_id"))).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of cosine 0.95 or more and keep one of each group."""
    linked = embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), threshold=0.95)
    return linked.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in each document."""
    docs = _table(spark, tables_dir, "documents")
    field = personal_data.fit(personal_data.labelled_examples(docs))
    kinds = F.transform(F.split("spans", ","), lambda span: F.substring_index(span, ":", 1))
    without = {kind: F.array_remove(kinds, kind) for kind in personal_data.KINDS}
    return personal_data.find(docs, field).select(
        F.col("id").alias("doc_id"),
        *[
            (F.size(kinds) - F.size(others)).cast("long").alias(f"n_{kind}")
            for kind, others in without.items()
        ],
        F.sha2("pattern_spans", 256).alias("base_sha256"),
        "spans",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, read them back and list the records."""
    folder = shared_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder, least_revisit_bytes=0)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json"), length=2048)
    return packing.pack(pieces, capacity=2048).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity by labelled neighbours; every fifth label stays out of the fit."""
    docs, labels = (_table(spark, tables_dir, x) for x in ("documents", "labels"))
    index = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, index).select(
        F.col("id").alias("doc_id"),
        toxicity.held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count what quality rules look at in each document, and keep those that no rule rejects."""
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    return quality_rules.judge(_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        n_words,
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated,
        ((n_words < 50) | (100 * repeated > 50 * n_words)).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (_table(spark, tables_dir, x) for x in ("documents", "benchmark"))
    return lexical_search.rank_documents(docs, items, most=20).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )
