"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the full output of the previous stage. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.packing import pack_sequences
from tillstar.llm.passages import remove_repeated_passages
from tillstar.llm.pieces import count_tokens
from tillstar.llm.quality import score_quality
from tillstar.llm.queries import (
    fit_corpus_quality_model,
    read_corpus_table,
    load_corpus_vocabulary,
)
from tillstar.llm.training import held_out
from tillstar.session import written

MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below 0.5."""
    scored_df = score_quality(
        _wrap_in_struct(docs), fit_corpus_quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 1).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language score is below ``MIN_LANGUAGE_SCORE``.

    If there are no language labels to train on, return the input unchanged.
    """
    model = fit_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_wrap_in_struct(docs), model)
        .filter(is_known_language)
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and recompute ``n_chars`` for modified texts."""
    wrapped_df = _wrap_in_struct(docs).withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    updated_doc = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        remove_repeated_passages(wrapped_df, window_words=50)
        .select(updated_doc.alias("document"))
        .select("document.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences. Documents without tokens get a row with a null placement."""
    return pack_sequences(count_tokens(docs, load_corpus_vocabulary()))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions with columns added by an operator."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
