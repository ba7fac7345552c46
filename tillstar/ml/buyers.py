"""Buyer segmentation and product recommendations."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.marts.customers import buyer_figures
from tillstar.marts.grains import BUYER_ID, PURCHASED_AT, buyer_purchases
from tillstar.ml.common import CUTOFF, SEED, before
from tillstar.ml.mixture import TopicMixture, slot_of
from tillstar.operators.joins import skew_join
from tillstar.session import written
from tillstar.sources.declared import ORDER_ITEMS
from tillstar.sources.raw import RawTables

# Score boost for previously purchased products, and the weight of cluster preference relative to global popularity.
REPURCHASE_BONUS = 3.0
PREFERENCE_WEIGHT = 0.25
_MIXTURE_ITERATIONS = 5


def customer_segments(
    spark: SparkSession, raw_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster buyers by k-means on their log-transformed, standardised recency, frequency and spend."""
    buyers = buyer_figures(RawTables.open(spark, raw_dir))
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in ("recency_days", "order_count", "spend")
    ]
    stats = buyers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, predictionCol="segment", tol=0.01, seed=SEED).fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def product_suggestions(
    spark: SparkSession,
    raw_dir: str,
    cutoff: date = CUTOFF,
    top: int = 10,
    tastes: int = 8,
) -> DataFrame:
    """Recommend the ``top`` products each buyer is most likely to buy, based on purchases before the cutoff.

    A mixture model groups buyers into ``tastes`` clusters by purchase history, without enumerating any pairs.
    A product's score is its share of all purchases plus its weighted share in the buyer's cluster, boosted if the
    buyer has purchased it before. The only candidates needed are therefore the buyer's previous purchases and
    their cluster's top products.
    """
    raw = RawTables.open(spark, raw_dir)
    orders = (
        buyer_purchases(raw)
        .filter(before(PURCHASED_AT, cutoff))
        .select("order_id", BUYER_ID)
    )
    lines = skew_join(
        raw.current(ORDER_ITEMS, "product_id").dropna(), orders, "order_id", "inner"
    )
    interactions = written(lines.select(BUYER_ID, "product_id").distinct())
    # The size of each buyer's set is bounded by the number of slots, regardless of purchase volume.
    baskets = written(
        interactions.groupBy(BUYER_ID).agg(
            F.collect_set(slot_of(F.col("product_id"))).alias("slots")
        )
    )
    buyer_clusters = written(
        TopicMixture.fit(baskets, tastes, _MIXTURE_ITERATIONS).assign(baskets)
    )
    interactions = written(skew_join(interactions, buyer_clusters, BUYER_ID))
    scores = written(_score_products_by_cluster(interactions))

    repurchase_scores = skew_join(
        interactions, scores, ["topic", "product_id"]
    ).withColumn("score", F.col("score") * (1 + REPURCHASE_BONUS))
    top_by_buyer = _collect_top_products(
        repurchase_scores, [BUYER_ID, "topic"], top, "own"
    )
    top_by_cluster = _collect_top_products(scores, ["topic"], top, "favourites")
    # Merge the two arrays within each buyer's row to avoid grouping or shuffling the cluster's top products per buyer.
    new_candidates = F.filter(
        "favourites",
        lambda candidate: ~F.array_contains("own.product_id", candidate.product_id),
    )
    top_candidates = F.slice(F.sort_array(F.concat("own", new_candidates)), 1, top)
    ranked = top_by_buyer.join(F.broadcast(top_by_cluster), "topic").select(
        BUYER_ID, F.posexplode(top_candidates).alias("place", "offer")
    )
    return ranked.select(
        BUYER_ID, (F.col("place") + 1).alias("suggestion_rank"), "offer.product_id"
    )


def _score_products_by_cluster(interactions: DataFrame) -> DataFrame:
    """Compute the ``score`` of every product in every buyer cluster."""
    cluster_sizes = dict(interactions.groupBy("topic").count().collect())
    global_share = F.count("*") / max(sum(cluster_sizes.values()), 1)
    scores = [
        F.struct(
            F.lit(topic),
            global_share
            + PREFERENCE_WEIGHT * F.count_if(F.col("topic") == topic) / size,
        )
        for topic, size in cluster_sizes.items()
    ]
    cluster_scores = (
        F.array(*scores)
        .cast("array<struct<topic: int, score: double>>")
        .alias("scores")
    )
    return (
        interactions.groupBy("product_id")
        .agg(cluster_scores)
        .select("product_id", F.inline("scores"))
    )


def _collect_top_products(
    scores: DataFrame, group_keys: list[str], top: int, output_col: str
) -> DataFrame:
    """Collect each group's ``top`` products into the array ``output_col``. Scores are negated to sort highest first."""
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("score"), "product_id")
    )
    candidate = F.struct((-F.col("score")).alias("minus_score"), "product_id")
    top_products = scores.withColumn("rank", rank).filter(F.col("rank") <= top)
    return top_products.groupBy(*group_keys).agg(
        F.collect_list(candidate).alias(output_col)
    )
