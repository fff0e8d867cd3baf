"""The operators applied to a folder of tables, each over all of its rows.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet``, ``labels.parquet``, ``embeddings.parquet`` and
``pages.parquet``, and returns one row for each document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import (
    bpe, byte_bpe, chunk_dedup, embedding_dedup, language_id, line_frequency, mixing, repeated_substrings, simhash, token_alignment,
    toxicity, url_filter,
)

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Host and path rules of the crawl policy; the longest that fits wins.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def fold_of(key: str, folds: int):
    """A fixed fold number for each document, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out of training to measure accuracy."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = fold_of("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training to measure accuracy."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    model = toxicity.train(docs, read(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that another document has before it."""
    return chunk_dedup.remove_repeats(read(spark, data_dir, "documents", "doc_id", "text"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules and cross-document line counts keep it."""
    judged = line_frequency.judge_documents(read(spark, data_dir, "documents", "doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent_chars")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once."""
    return repeated_substrings.remove_repeated(read(spark, data_dir, "documents", "doc_id", "text"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(read(spark, data_dir, "embeddings", "vec_id", "embedding"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode_documents(read(spark, data_dir, "documents", "doc_id", "text"), path, with_ids=False).drop("text")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    weights = url_filter.train(url_filter.labelled_urls())
    return url_filter.filter_urls(read(spark, data_dir, "pages", "page_id", "url"), weights, URL_RULES).drop("url")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = read(spark, data_dir, "documents", "doc_id", "source")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level tokens and pieces overlap in every document, and how common their pairs are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(read(spark, data_dir, "documents", "doc_id", "text"),
                                            os.path.join(folder, BYTE_TOKENIZER_FILE), os.path.join(folder, PIECE_MODEL_FILE))


def tokenize_bytes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token count and digests of ids and decoded text for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_RANKS_FILE)
    return byte_bpe.encode_documents(read(spark, data_dir, "documents", "doc_id", "text"), path, with_ids=False).drop("text")
