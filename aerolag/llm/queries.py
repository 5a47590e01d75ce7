"""Queries that run each operator with production settings on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length

from aerolag.llm.decontamination import find_overlaps
from aerolag.llm.embedding_dedup import embedding_groups
from aerolag.llm.html_extraction import extract_main_text
from aerolag.llm.language_id import identify_languages, train_language_model
from aerolag.llm.line_dedup import dedupe_lines
from aerolag.llm.lm_scoring import train_and_score
from aerolag.llm.near_dedup import near_duplicate_groups
from aerolag.llm.packing import pack_pieces
from aerolag.llm.sharding import (
    DEFAULT_SHARD_BYTES,
    SHARD_ID,
    hash_prefix,
    write_shards,
)
from aerolag.llm.substring_dedup import remove_repeated_substrings
from aerolag.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, PAGES, text_or_empty
from aerolag.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from aerolag.runtime import scratch_path, repartition_small_input

SEQUENCE_TOKENS = 4096
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as the search budget allows."""
    return build_packing_plan(_load_documents(spark, data_dir))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.9, and mark the first of each group as kept."""
    return embedding_groups(EMBEDDINGS.load(spark, data_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    articles = extract_main_text(repartition_small_input(PAGES.load(spark, data_dir)))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% Jaccard similarity on five-word shingles, marking each group's first as kept."""
    return near_duplicate_groups(_load_documents(spark, data_dir))


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduped = dedupe_lines(DOCUMENTS.load(spark, data_dir))
    return deduped.selectExpr(
        "doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed)) AS n_removed",
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each by pseudo-likelihood."""
    scored = train_and_score(_load_documents(spark, data_dir))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of overlapping benchmark items and lowest item id."""
    overlaps = find_overlaps(
        _load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return overlaps.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(overlaps)) AS n_items",
        "array_min(overlaps.item_id) AS first_item_id",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and label all of them; the holdout measures accuracy."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "bigint(size(spans)) AS n_spans"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards of at most ``max_bytes`` of text, and return each document's shard and size."""
    shards = write_shards(
        DOCUMENTS.load(spark, data_dir),
        output_dir or scratch_path(spark, "shards"),
        max_bytes,
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return shards.select(
        "doc_id", SHARD_ID, hash_prefix(col(SHARD_ID)).alias("hash_prefix"), n_bytes
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings; return each document's removal counts and a hash of the rest."""
    return remove_repeated_substrings(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(DOCUMENTS.load(spark, data_dir))
