"""Queries that run the operators over full corpus tables with production settings.

The corpus directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.additive_model import AdditiveModel
from tillstar.llm.embedding_duplicates import embedding_duplicate_groups
from tillstar.llm.html_text import extract_text
from tillstar.llm.language import fit_language_model, identify_languages
from tillstar.llm.near_duplicates import near_duplicate_groups
from tillstar.llm.packing import pack_sequences
from tillstar.llm.passages import remove_repeated_passages
from tillstar.llm.pieces import (
    Vocabulary,
    count_tokens,
    encode_and_verify,
    read_vocabulary,
)
from tillstar.llm.quality import fit_quality_model, score_quality
from tillstar.llm.training import held_out
from tillstar.llm.urls import ALLOW, BLOCK, classify_urls
from tillstar.llm.words import WORD_PATTERN
from tillstar.session import create_local_df

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def load_corpus_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``model_file``, defaulting to the standard model in ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> AdditiveModel:
    """Fit the quality model on labeled documents, excluding the holdout set."""
    labels_df = read_corpus_table(spark, corpus_dir, "labels").filter(~held_out())
    return fit_quality_model(
        read_corpus_table(spark, corpus_dir, "documents"), labels_df
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_corpus_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text"
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents"),
        shingle_words=3,
        threshold=0.85,
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL."""
    rules_df = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    classified_df = classify_urls(
        read_corpus_table(spark, corpus_dir, "pages"), rules_df
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate 50-word passages and report per-document removal counts and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.array_join(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0), " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    documents_df = read_corpus_table(spark, corpus_dir, "documents")
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize every document and report whether decoding restores the original text."""
    encoded_df = encode_and_verify(
        read_corpus_table(spark, corpus_dir, "documents"),
        load_corpus_vocabulary(model_file),
    )
    return encoded_df.select(
        "doc_id",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit the quality model on the training split and score every document."""
    scored_df = score_quality(
        read_corpus_table(spark, corpus_dir, "documents"),
        fit_corpus_quality_model(spark, corpus_dir),
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Pack the tokens of every document into training sequences."""
    return pack_sequences(
        count_tokens(
            read_corpus_table(spark, corpus_dir, "documents"),
            load_corpus_vocabulary(model_file),
        )
    )


def near_duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "embeddings")
    )
