"""Cluster near-duplicate documents using a chosen-path set similarity join over MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Assign the remaining documents to nodes in the trees of :mod:`tillstar.llm.chosen_path`.
3. Compare each pivot, in blocks, with the documents that repeatedly collide with it. This connects a large cluster
   of near-duplicates in linear work, and nodes whose members are all connected can be pruned.
4. Split large nodes again and compare all pairs in small ones. Nodes that are still large at maximum depth also
   get an all-pairs comparison, in tiles.

Every edge is verified on the full shingle sets. Texts are shuffled once per block they are compared with, never
once per document pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.chosen_path import PASSES, Forest, expand_nodes, to_signature_matrix
from tillstar.llm.frames import map_chunks, map_groups, left_join_lookup
from tillstar.llm.links import label_components, find_linked_components
from tillstar.llm.shingles import ShingleSets
from tillstar.llm.words import find_run_starts
from tillstar.operators.bloom import (
    BROADCAST_WORDS,
    build_bloom_filter,
    bloom_prefilter,
    with_maybe_seen,
)
from tillstar.operators.joins import skew_join, union_all
from tillstar.session import written

# Approximate size limits for a block or leaf, in documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS = 250
BLOCK_SHINGLES = 500_000
_MIN_PIVOT_COLLISIONS = 3


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents`` (``doc_id``, ``text``).

    Two documents match if the Jaccard similarity of their :class:`ShingleSets` is at least ``threshold``.
    ``component_id`` is the smallest ID in the connected component of matches, and that document is marked ``kept``.
    A pair exactly at the threshold is found with probability at least ``recall``; the probability is much higher
    for more similar pairs and smaller nodes.

    Rows with a null ID, null text or no words match nothing and are kept. Duplicate rows count as one document, and
    each gets its result. Different texts that share an ID also get one row each, but only the maximum text is
    checked for near-duplicates. Texts are never truncated, other columns are ignored, and empty input yields empty
    output.
    """
    forest = Forest.for_recall(threshold, recall)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = written(_compute_sketches(texts, shingle_words))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sets = written(_deduplicate_shingle_sets(sketches.filter(is_matchable)))

    members = written(
        _with_pivots(expand_nodes(unique_sets.select("doc_id", "signature"), forest))
    )
    collisions = members.groupBy("doc_id", "pivot").agg(F.count("*").alias("meetings"))
    collisions = written(
        skew_join(collisions, unique_sets.select("doc_id", "weight"), "doc_id", "inner")
    )
    pivot_edges = _confirmed(
        _build_pivot_groups(collisions), texts, shingle_words, threshold
    )
    assignments = written(
        _assign_components_and_blocks(
            unique_sets,
            collisions,
            find_linked_components(unique_sets.select("doc_id"), pivot_edges),
        )
    )

    leaves = _expand_to_leaves(members.select("node", "doc_id"), assignments, forest)
    leaf_edges = _confirmed(
        _build_candidate_groups(leaves, assignments, forest),
        texts,
        shingle_words,
        threshold,
    )
    components = find_linked_components(
        unique_sets.select("doc_id"),
        leaf_edges.union(assignments.select("doc_id", "component")),
    )

    component_lookup = unique_sets.join(
        components, F.col("doc_id") == F.col("node")
    ).select("digest", "component")
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("doc_id"))
    return left_join_lookup(sketches, component_lookup, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` marks as kept, unchanged.

    Rows that share an ID are deduplicated to the one with the maximum text, and all rows with a null ID are kept.
    A fixed-size Bloom filter lets most unaffected documents bypass the shuffles.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold).dropna(
        subset="doc_id"
    )
    doc_status = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = written(doc_status.filter(~F.col("kept") | (F.col("rows") > 1)))
    rows = documents.select(
        F.col("doc_id").cast("long"), F.struct(documents["*"]).alias("row")
    )
    bloom = F.broadcast(build_bloom_filter(duplicates, ["doc_id"], BROADCAST_WORDS))
    flagged_rows = with_maybe_seen(rows, ["doc_id"], bloom, BROADCAST_WORDS)

    is_candidate = F.col("maybe_seen") & F.col("doc_id").isNotNull()
    deduplicated = (
        flagged_rows.filter(is_candidate)
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
    )
    retained_rows = deduplicated.join(
        duplicates.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    return (
        flagged_rows.filter(~is_candidate)
        .select("row.*")
        .union(retained_rows.select("row.*"))
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> tuple:
        shingle_sets = ShingleSets(chunk["text"], shingle_words)
        return (
            chunk["doc_id"],
            shingle_sets.sizes,
            shingle_sets.digests(),
            shingle_sets.signatures(),
        )

    return map_chunks(
        texts,
        sketch_chunk,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the smallest ``doc_id`` per shingle set and add ``weight``, the block capacity it uses."""
    size = F.greatest(F.max("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.least(size, F.lit(BLOCK_SHINGLES // 2)).alias("weight"),
        F.first("signature").alias("signature"),
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Drop singleton nodes and add each remaining node's ``pivot``, the member with the lowest ``doc_id`` hash."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min_by("doc_id", F.xxhash64("doc_id"))
    )
    return skew_join(
        members,
        nodes.filter(F.col("size") > 1).drop("size").toDF("node", "pivot"),
        "node",
        "inner",
    )


def _build_pivot_groups(collisions: DataFrame) -> DataFrame:
    """Group documents that frequently collide with a pivot into blocks, adding the pivot to each block."""
    candidates = collisions.filter(
        (F.col("meetings") >= _MIN_PIVOT_COLLISIONS)
        & (F.col("doc_id") != F.col("pivot"))
    )
    blocks = _split_into_blocks(candidates, F.col("pivot"))
    return blocks.select("block", F.explode(F.array("doc_id", "pivot"))).toDF(
        "group", "doc_id"
    )


def _assign_components_and_blocks(
    unique_sets: DataFrame, collisions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Assign each shingle set its current ``component`` and a ``block`` of similar sets, reused across all trees.

    Large components get dedicated blocks. Other sets are blocked by their lowest-hash pivot, which members of a
    dense cluster tend to share.
    """
    pivots = collisions.groupBy("doc_id").agg(
        F.min_by("pivot", F.xxhash64("pivot")).alias("pivot")
    )
    enriched_sets = unique_sets.join(pivots, "doc_id").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    is_large = F.col("size") * 2 > BLOCK_DOCUMENTS
    blocking_key = F.xxhash64(
        is_large, F.when(is_large, F.col("component")).otherwise(F.col("pivot"))
    )
    return _split_into_blocks(enriched_sets, blocking_key).select(
        "doc_id", "weight", "signature", "component", "block"
    )


def _split_into_blocks(df: DataFrame, blocking_key: Column) -> DataFrame:
    """Add ``block`` by hashing the rows of each blocking key into as many blocks as their total weight requires."""
    df = df.withColumn("family", blocking_key)
    block_counts = df.groupBy("family").agg(
        _required_block_count(F.sum("weight")).alias("parts")
    )
    salt = F.pmod(F.xxhash64("family", "doc_id"), F.col("parts"))
    return skew_join(df, block_counts, "family", "inner").withColumn(
        "block", F.xxhash64("family", salt)
    )


def _required_block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _expand_to_leaves(
    members: DataFrame, assignments: DataFrame, forest: Forest
) -> DataFrame:
    """Split nodes until each is connected, small or at maximum depth, and return the members of unconnected leaves.

    A node's core (its heaviest component) is excluded from its size, because it needs no internal comparisons and
    splitting would not shrink it.
    """
    leaves = []
    is_large = F.col("node_weight") - F.col("core.weight") > BLOCK_SHINGLES
    level = _filter_unconnected_nodes(members, assignments)
    while len(leaves) + 1 < PASSES and not level.filter(is_large).isEmpty():
        leaves.append(level.filter(~is_large))
        level = _filter_unconnected_nodes(
            expand_nodes(
                level.filter(is_large).select("node", "doc_id", "signature"), forest
            ),
            assignments,
        )
    return union_all([*leaves, level])


def _filter_unconnected_nodes(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components, with each node's heaviest component as ``core``."""
    component_weights = (
        members.join(assignments, "doc_id")
        .groupBy("node", "component")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = component_weights.groupBy("node").agg(
        F.sum("weight").alias("node_weight"),
        F.max(F.struct("weight", "component")).alias("core"),
    )
    unconnected_nodes = nodes.filter(F.col("node_weight") > F.col("core.weight"))
    return written(
        skew_join(members, unconnected_nodes, "node", "inner").join(
            assignments, "doc_id"
        )
    )


def _assign_tiles(leaves: DataFrame) -> DataFrame:
    """Create one tile per small leaf and one per block pair in a large leaf, skipping pairs entirely within the core.

    A dense cluster fills a leaf in every tree, but its blocks are the same across trees, so each tile is built once.
    """
    is_small = F.col("node_weight") <= BLOCK_SHINGLES
    columns = ("signature", "component", "block")
    in_core = F.every(F.col("component") == F.col("core.component"))
    leaf_blocks = (
        leaves.filter(~is_small).groupBy("node", "block").agg(in_core.alias("in_core"))
    )
    non_core_blocks = leaf_blocks.filter(~F.col("in_core")).select(
        "node", F.col("block").alias("met")
    )
    block_pair = F.sort_array(F.array_distinct(F.array("block", "met"))).alias("sides")
    tiles = (
        skew_join(leaf_blocks, non_core_blocks, "node", "inner")
        .select(block_pair)
        .distinct()
    )
    large_leaf_members = leaves.filter(~is_small).select("doc_id", *columns).distinct()
    tile_members = tiles.select(
        F.xxhash64("sides").alias("tile"), F.explode("sides").alias("block")
    ).join(large_leaf_members, "block")
    return tile_members.select("tile", *columns).union(
        leaves.filter(is_small).select("node", *columns)
    )


def _build_candidate_groups(
    leaves: DataFrame, assignments: DataFrame, forest: Forest
) -> DataFrame:
    """Build one group per block pair from the components in either block that have a candidate match in the other."""

    def find_candidates(tile: pa.RecordBatch) -> tuple:
        tile = tile.sort_by([("block", "ascending"), ("component", "ascending")])
        components = tile["component"].to_numpy()
        blocks = tile["block"].to_numpy()
        is_candidate = forest.candidates(to_signature_matrix(tile)) & (
            components[:, None] != components
        )
        row_starts = find_run_starts(blocks, components)
        col_starts = find_run_starts(blocks)
        rows, cols = np.nonzero(
            np.logical_or.reduceat(
                np.logical_or.reduceat(is_candidate, col_starts, axis=1), row_starts
            )
        )
        return (
            components[row_starts[rows]],
            blocks[row_starts[rows]],
            blocks[col_starts[cols]],
        )

    candidates = map_groups(
        _assign_tiles(leaves),
        ["tile"],
        find_candidates,
        "component long, block long, met long",
    ).distinct()
    group_key = F.xxhash64(F.least("block", "met"), F.greatest("block", "met"))
    return candidates.join(assignments, ["block", "component"]).select(
        group_key.alias("group"), "doc_id"
    )


def _confirmed(
    groups: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify matches within each group by exact Jaccard similarity and return edges spanning each component."""
    min_jaccard = Fraction(threshold).limit_denominator()

    def verify_group(group: pa.RecordBatch) -> tuple:
        shingle_sets = ShingleSets(group["text"], shingle_words)
        doc_ids = group["doc_id"].to_numpy()
        intersection_sizes = shingle_sets.overlaps()
        union_sizes = (
            shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection_sizes
        )
        roots = doc_ids[
            label_components(
                intersection_sizes * min_jaccard.denominator
                >= union_sizes * min_jaccard.numerator
            )
        ]
        return doc_ids[doc_ids != roots], roots[doc_ids != roots]

    candidates = written(groups.distinct())
    candidate_texts = (
        bloom_prefilter(texts, candidates, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return map_groups(
        skew_join(candidates, candidate_texts, "doc_id", "inner"),
        ["group"],
        verify_group,
        "doc_id long, root long",
    )
