"""Exact item co-occurrence in baskets, computed without enumerating every pair in a very large basket.

Each item's largest basket is excluded from candidate generation if it is wide. Pairs come only from the item's
other baskets, and the excluded basket's contribution is looked up or counted afterwards. This is the prefix filter
of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). The largest wide basket therefore generates no pairs,
and the others are split into tiles of bounded size that are distributed across tasks.

Per-item results avoid most of that tiling too. Items that belong to the same set of wide baskets form an
equivalence class, and only one representative per class is processed.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.functions.measures import zero_if_null
from tillstar.operators.joins import skew_join, union_all
from tillstar.session import checkpoint, written

WIDE_BASKET_THRESHOLD = 64
_ITERATIONS_PER_CHECKPOINT = 3


class Baskets:
    """Co-occurrence over distinct, non-null ``(basket, item)`` rows. Wide baskets exceed ``wide_threshold`` items."""

    def __init__(
        self, memberships: DataFrame, wide_threshold: int = WIDE_BASKET_THRESHOLD
    ):
        self._wide = wide_threshold
        basket_sizes = (
            memberships.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        self._shared = checkpoint(
            skew_join(memberships, basket_sizes, "basket", "inner")
        )
        self._in_wide = self._shared.filter(F.col("size") > wide_threshold)
        self._asides = self._in_wide.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("aside")
        )
        with_excluded_basket = skew_join(self._shared, self._asides, "item")
        self._listed = with_excluded_basket.filter(
            ~F.col("basket").eqNullSafe(F.col("aside.basket"))
        )

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs with ``item < partner`` that share at least two baskets, with the count in ``baskets``.

        Every such pair shares a basket that neither item excludes, so it is always a candidate. Its count can
        only be missing the smaller of the two excluded baskets.
        """
        both_have_exclusion = (
            F.col("aside").isNotNull() & F.col("partner_aside").isNotNull()
        )
        item_basket_is_smaller = F.col("aside") <= F.col("partner_aside")
        candidates = (
            self._tiled_pairs(self._listed, self._listed)
            .filter(F.col("item") < F.col("partner"))
            .groupBy(
                "item",
                "partner",
                F.when(
                    both_have_exclusion, F.least("aside", "partner_aside").basket
                ).alias("basket"),
                F.when(item_basket_is_smaller, F.col("partner"))
                .when(both_have_exclusion, F.col("item"))
                .alias("sought"),
            )
            .count()
            .filter((F.col("count") > 1) | F.col("basket").isNotNull())
        )
        wide_memberships = self._in_wide.select(
            "basket", F.col("item").alias("sought"), F.lit(1).alias("found")
        )
        return (
            skew_join(candidates, wide_memberships, ["basket", "sought"])
            .select(
                "item",
                "partner",
                (F.col("count") + zero_if_null("found")).alias("baskets"),
            )
            .filter(F.col("baskets") > 1)
        )

    def repeated_links(self) -> DataFrame:
        """Return a reduced ``(item, partner)`` edge list with the same connectivity as :meth:`repeated_pairs`."""
        narrow_edges = self._narrow_pairs().filter(
            (F.col("count") > 1) | F.col("share_wide")
        )
        class_edges = self._twins.filter(F.col("wide_baskets") > 1).withColumnRenamed(
            "twin", "partner"
        )
        representative_edges = Baskets(
            self._standing.select("basket", "item"), self._wide
        ).repeated_pairs()
        return union_all(
            edges.select("item", "partner")
            for edges in (narrow_edges, class_edges, representative_edges)
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the ``neighbour_count`` of distinct co-occurring items for each ``item`` that has any."""
        weights = self._twins.filter(F.col("item") == F.col("twin")).select(
            "item", F.col("twins").alias("weight")
        )
        neighbour_weights = Baskets(
            self._standing.select("basket", "item"), self._wide
        )._neighbour_weights(weights)
        wide_items = skew_join(
            self._twins, neighbour_weights.withColumnRenamed("item", "twin"), "twin"
        )
        wide_counts = wide_items.select(
            "item", (F.col("twins") - 1 + zero_if_null("weight")).alias("count")
        )
        narrow_counts = (
            self._narrow_pairs().filter(~F.col("share_wide")).select("item", F.lit(1))
        )
        return (
            wide_counts.union(narrow_counts)
            .groupBy("item")
            .agg(F.sum("count").alias("neighbour_count"))
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return the PageRank ``score`` of each co-occurring ``item``, with edges weighted by shared basket count.

        Scores propagate from items to baskets and back, so an iteration processes one row per membership rather
        than one per pair. The resulting self-loops are cancelled by a synthetic, negative-weight basket for
        each item.
        """
        items = checkpoint(
            self._shared.groupBy("item")
            .agg(
                F.sum(F.col("size") - 1).alias("strength"),
                F.count("*").alias("baskets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        basket_ids = checkpoint(
            self._shared.select("basket")
            .distinct()
            .withColumn("hub", F.monotonically_increasing_id())
        )
        inverse_degree = (1 / F.col("strength")).alias("share")
        edges = written(
            skew_join(skew_join(self._shared, basket_ids, "basket"), items, "item")
            .select("node", "hub", inverse_degree, F.lit(1).alias("weight"))
            .union(
                items.select(
                    "node", -1 - F.col("node"), inverse_degree, -F.col("baskets")
                )
            )
        )
        uniform_score = 1 / max(items.count(), 1)
        scores = items.select("node", F.lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            contributions = skew_join(edges, scores, "node", "inner")
            basket_scores = contributions.groupBy("hub").agg(
                F.sum(F.col("score") * F.col("share")).alias("pool")
            )
            score = (1 - damping) * uniform_score + damping * F.sum(
                F.col("pool") * F.col("weight")
            )
            scores = (
                skew_join(edges, basket_scores, "hub", "inner")
                .groupBy("node")
                .agg(score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = written(scores)
        return items.join(scores, "node").select("item", "score")

    @cached_property
    def _twins(self) -> DataFrame:
        """Each wide-basket ``item``, its ``wide_baskets`` count, class size (``twins``) and representative (``twin``)."""
        digest = [
            F.bit_xor(fingerprint("basket")[half]).alias(half)
            for half in ("high", "low")
        ]
        items = self._in_wide.groupBy("item").agg(
            F.count("*").alias("wide_baskets"), *digest
        )
        classes = items.groupBy("high", "low").agg(
            F.min("item").alias("twin"), F.count("*").alias("twins")
        )
        return written(skew_join(items, classes, ["high", "low"]).drop("high", "low"))

    @cached_property
    def _standing(self) -> DataFrame:
        """Wide-basket memberships, filtered to the representative of each equivalence class."""
        return written(
            skew_join(
                self._in_wide,
                self._twins.filter(F.col("item") == F.col("twin")),
                "item",
                "left_semi",
            )
        )

    def _narrow_pairs(self) -> DataFrame:
        """Count shared narrow baskets per ``(item, partner)``; ``share_wide`` flags pairs also sharing a wide one."""
        narrow_memberships = skew_join(
            self._shared.filter(F.col("size") <= self._wide), self._twins, "item"
        )
        item_class = F.when(F.col("twin").isNotNull(), F.struct("wide_baskets", "twin"))
        items = narrow_memberships.select("basket", "item", item_class.alias("kind"))
        # Start from the representative with fewer wide baskets, then check those baskets for the other one.
        sorted_classes = F.sort_array(F.array("kind", "partner_kind"))
        pairs = written(
            items.join(items.toDF("basket", "partner", "partner_kind"), "basket")
            .filter(F.col("item") != F.col("partner"))
            .groupBy(
                "item",
                "partner",
                sorted_classes[0]["twin"].alias("rarer"),
                sorted_classes[1]["twin"].alias("commoner"),
            )
            .count()
        )
        class_pairs = pairs.select("rarer", "commoner").dropna().distinct()
        wide_memberships = self._standing.select("basket", "item")
        candidate_baskets = skew_join(
            class_pairs, wide_memberships.toDF("basket", "rarer"), "rarer", "inner"
        )
        shared_baskets = skew_join(
            candidate_baskets,
            wide_memberships.toDF("basket", "commoner"),
            ["basket", "commoner"],
            "left_semi",
        )
        wide_pairs = shared_baskets.select(
            "rarer", "commoner", F.lit(True).alias("share_wide")
        ).distinct()
        return skew_join(pairs, wide_pairs, ["rarer", "commoner"]).fillna(
            {"share_wide": False}
        )

    def _neighbour_weights(self, weights: DataFrame) -> DataFrame:
        """Sum the ``weight`` of distinct co-occurring items for each ``item`` that has any."""
        partners = (
            self._tiled_pairs(self._listed, self._shared)
            .filter(F.col("item") != F.col("partner"))
            .select("item", "partner", F.col("aside.basket").alias("basket"))
            .distinct()
        )
        wide_memberships = self._in_wide.select(
            "basket", F.col("item").alias("partner")
        )
        partner_weights = weights.withColumnRenamed("item", "partner")
        other_partners = skew_join(
            skew_join(partners, wide_memberships, ["basket", "partner"], "left_anti"),
            partner_weights,
            "partner",
        )
        basket_totals = (
            skew_join(wide_memberships, partner_weights, "partner")
            .groupBy("basket")
            .agg(F.sum("weight").alias("total"))
        )
        excluded_totals = skew_join(
            self._asides.select("item", "aside.basket"), basket_totals, "basket"
        ).join(weights, "item")
        contributions = other_partners.select("item", "weight").union(
            excluded_totals.select("item", F.col("total") - F.col("weight"))
        )
        return contributions.groupBy("item").agg(F.sum("weight").alias("weight"))

    def _tiled_pairs(self, items: DataFrame, partners: DataFrame) -> DataFrame:
        """Generate pairs by joining on basket and tile. A tile holds about ``wide_threshold`` rows from each side.

        Size estimates do not account for both sides being replicated per tile, so the join must not be broadcast.
        """
        grid_sizes = items.groupBy("basket").agg(
            F.ceil(F.count("*") / self._wide).alias("rows")
        )
        tile_counts = {
            "row": F.col("rows"),
            "column": F.ceil(F.col("size") / self._wide),
        }

        def assign_tiles(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return (
                skew_join(df, grid_sizes, "basket", "inner")
                .withColumn(
                    hashed_axis, F.pmod(F.xxhash64("item"), tile_counts[hashed_axis])
                )
                .withColumn(
                    replicated_axis,
                    F.explode(F.sequence(F.lit(0), tile_counts[replicated_axis] - 1)),
                )
                .drop("size", "rows")
            )

        right = assign_tiles(partners, "column", "row").withColumnsRenamed(
            {"item": "partner", "aside": "partner_aside"}
        )
        return assign_tiles(items, "row", "column").join(
            right.hint("merge"), ["basket", "row", "column"]
        )
