"""Sentiment and topic models for review comments. The vocabulary is learned from the data, so any language works."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import zero_if_null, is_low_score, is_valid_score
from tillstar.functions.text import words
from tillstar.ml.common import CUTOFF, before, get_single_class_probability
from tillstar.ml.mixture import TopicMixture, slot_of
from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint, create_empty_df, written
from tillstar.sources.declared import REVIEWS
from tillstar.sources.raw import RawTables

TERMS_PER_TOPIC = 8
_TOPIC_SCHEMA = "topic int, top_terms array<string>, review_count long, mean_score double, low_share double"


def review_comment_sentiment(
    spark: SparkSession, raw_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a review on or after the cutoff scores 1 or 2, using only its title and message.

    Trains Naive Bayes on the full vocabulary of earlier reviews and applies the word weights with a join. Words
    are deduplicated per review so that a long, repetitive comment does not outweigh many others.
    """
    reviews = checkpoint(
        _load_tokenized_comments(spark, raw_dir)
        .filter(
            is_valid_score()
            & F.col("review_creation_date").isNotNull()
            & (F.col("review_comment_message") != "")
        )
        .withColumns(
            {"is_low": is_low_score(), "past": before("review_creation_date", cutoff)}
        )
        .select(
            *REVIEWS.key, F.array_distinct("words").alias("words"), "is_low", "past"
        )
    )
    scoring_df = reviews.filter(~F.col("past"))
    train_df = reviews.filter(F.col("past") & (F.array_size("words") > 0))
    train_df = train_df.withColumn("label", F.col("is_low").cast("double"))
    constant_probability = get_single_class_probability(train_df)
    if constant_probability is not None:
        return scoring_df.select(
            *REVIEWS.key, "is_low", F.lit(constant_probability).alias("low_probability")
        )
    is_low = F.col("is_low")
    tokens = train_df.select(F.explode("words").alias("word"), is_low)
    word_counts = written(
        tokens.groupBy("word")
        .agg(F.count_if(is_low) + 1, F.count_if(~is_low) + 1)
        .toDF("word", "low", "other")
    )
    low_total, other_total = word_counts.agg(F.sum("low"), F.sum("other")).first()
    weights = word_counts.select(
        "word",
        F.log(F.col("low") / F.col("other") * (other_total / low_total)).alias(
            "weight"
        ),
    )
    prior_log_odds = train_df.agg(
        F.log(F.count_if(is_low) / F.count_if(~is_low))
    ).first()[0]
    probability = 1 / (1 + F.exp(-prior_log_odds - zero_if_null(F.sum("weight"))))
    weighted_tokens = skew_join(
        scoring_df.withColumn("word", F.explode_outer("words")), weights, "word"
    )
    return weighted_tokens.groupBy(*REVIEWS.key, "is_low").agg(
        probability.alias("low_probability")
    )


def review_comment_topics(
    spark: SparkSession, raw_dir: str, topics: int = 8, passes: int = 12
) -> DataFrame:
    """Cluster review comments into topics and report which topics are associated with low scores.

    Returns one row per topic found, with its top terms, review count and statistics over valid scores.
    """
    reviews = written(
        _load_tokenized_comments(spark, raw_dir)
        .filter(F.array_size("words") > 0)
        .select(
            F.array_distinct("words"), F.when(is_valid_score(), F.col("review_score"))
        )
        .toDF("words", "review_score")
    )
    if reviews.isEmpty():
        return create_empty_df(spark, _TOPIC_SCHEMA)
    documents = reviews.withColumn(
        "slots", F.array_distinct(F.transform("words", slot_of))
    )
    assignments = written(TopicMixture.fit(documents, topics, passes).assign(documents))
    topic_stats = assignments.groupBy("topic").agg(
        F.count("*").alias("review_count"),
        F.avg("review_score").alias("mean_score"),
        F.avg(is_low_score().cast("int")).alias("low_share"),
    )
    return _extract_top_terms(assignments).join(topic_stats, "topic")


def _extract_top_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by their contribution to its KL divergence from the whole corpus."""
    token_counts = dict(
        assignments.groupBy("topic").agg(F.sum(F.array_size("words"))).collect()
    )
    topic_token_count = F.lit(
        [token_counts.get(topic, 0) for topic in range(max(token_counts) + 1)]
    )[F.col("topic")]
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_freq = F.col("count") / topic_token_count
    corpus_freq = F.sum("count").over(Window.partitionBy("word")) / sum(
        token_counts.values()
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("telling"), "word")
    )
    return (
        word_counts.withColumn("telling", topic_freq * F.log(topic_freq / corpus_freq))
        .withColumn("place", rank)
        .filter(F.col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "top_terms"
            )
        )
    )


def _load_tokenized_comments(spark: SparkSession, raw_dir: str) -> DataFrame:
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    return (
        RawTables.open(spark, raw_dir)
        .current(REVIEWS, *REVIEWS.values)
        .withColumn("words", words(text))
    )
