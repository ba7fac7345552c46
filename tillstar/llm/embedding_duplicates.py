"""Near-duplicate vector detection using sorted passes over random-projection LSH keys (Charikar, 2002).

Each pass sorts all vectors by their sign bits against its own random hyperplanes, which places similar vectors
close together, and compares each vector with a window of its neighbours. If a prefix bucket (the vectors that
share a key's leading bits) exceeds the window, the whole bucket is compared in bounded tiles, so no links are
lost. A pair is therefore found whenever it shares a prefix in any pass, which determines the number of passes.

Such a pair is verified only in the first of those passes, which deduplicates across passes without listing pairs.
The passes shuffle only a sketch of each vector: the leading bits of all its keys. The full vector is joined only
to the tiles where its sketch forms a candidate pair, so most vectors are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.llm.frames import map_groups, with_computed_columns, left_join_lookup
from tillstar.llm.links import label_components, find_linked_components
from tillstar.llm.words import counts_to_offsets, utf8_bytes
from tillstar.operators.bloom import bloom_prefilter
from tillstar.operators.joins import skew_join
from tillstar.operators.ordered import with_running_totals
from tillstar.session import written

KEY_BITS = 48
WINDOWS_PER_BLOCK = 8
_MIN_SKETCHED_BITS = 16
# Fraction of the false-negative budget allocated to the sketch prefilter.
_PREFILTER_MISS_SHARE = 0.01
_RANK_PARTITION_KEYS = ["pass", "dimensions"]
_TILE_KEYS = [*_RANK_PARTITION_KEYS, "low", "high"]


@dataclass(frozen=True)
class Projections:
    """LSH parameters, with one sort key per pass. Vectors that share a key's first ``prefix_bits`` are always compared.

    A sketch holds each key's first ``sketched_bits``. Sketches match within Hamming distance ``most_differing``.
    """

    passes: int
    prefix_bits: int
    sketched_bits: int
    most_differing: int

    @classmethod
    def for_recall(
        cls, n_vectors: int, window: int, threshold: float, recall: float
    ) -> "Projections":
        """Size buckets to about ``window`` unrelated vectors, with enough passes for ``recall`` at the threshold."""
        prefix_bits = min(
            max(math.ceil(math.log2(max(n_vectors, 1) / window)), 1), KEY_BITS
        )
        flip_prob = math.acos(threshold) / math.pi
        sketched_bits = max(prefix_bits, _MIN_SKETCHED_BITS)
        passes = math.ceil(
            math.log(
                (1 - recall) * (1 - _PREFILTER_MISS_SHARE),
                1 - (1 - flip_prob) ** prefix_bits,
            )
        )
        return cls(
            passes,
            prefix_bits,
            sketched_bits,
            _binomial_bound(
                passes * sketched_bits, flip_prob, (1 - recall) * _PREFILTER_MISS_SHARE
            ),
        )

    def planes(self, dimensions: int) -> np.ndarray:
        """Generate the random hyperplanes, with shape (pass, bit, dimension)."""
        return np.random.default_rng(dimensions).standard_normal(
            (self.passes, KEY_BITS, dimensions)
        )


def embedding_duplicate_groups(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    window: int = 64,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors_df`` (``vec_id``, ``embedding``).

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``, with no false positives.
    A pair at the threshold is found with probability at least ``recall``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id in the connected component, and ``kept`` flags that vector.

    A row has no links if its id is null, or if its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions never link. Exact duplicates, identified by 128-bit hashes, are searched
    once and are all linked. Rows with the same id count as one vector and get the same result; if their embeddings
    differ, the valid one with the largest hash is used. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "The threshold and the recall must lie in (0, 1), and the window must be positive."
        )
    hashed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        "embedding",
        fingerprint("embedding").alias("content"),
    )
    valid_df = hashed_df.filter(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    members_df = written(
        valid_df.groupBy("vec_id").agg(F.max("content").alias("content"))
    )
    distinct_df = written(
        members_df.groupBy("content").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    projections = Projections.for_recall(distinct_df.count(), window, threshold, recall)
    keyed_df = written(
        _compute_lsh_keys(valid_df, projections)
        .dropDuplicates(["content"])
        .join(distinct_df, "content")
    )
    tiles = _assign_tiles(_rank_by_key(keyed_df), projections, window).join(
        keyed_df.select("node", "sketch"), "node"
    )
    candidates_df = written(
        _prefilter_tiles(tiles, projections).join(distinct_df, "node")
    )
    embeddings_df = bloom_prefilter(
        valid_df.drop("vec_id"), candidates_df, ["content"]
    ).dropDuplicates(["content"])
    verified_df = written(
        _compared(candidates_df.join(embeddings_df, "content"), projections, threshold)
    )

    window_links_df = (
        verified_df.select("node", F.inline("strays"))
        .distinct()
        .select("node", "copies")
    )
    link_counts_df = (
        verified_df.select("node", "links")
        .union(window_links_df)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    components_df = find_linked_components(
        distinct_df.select("node"), verified_df.select("node", "root").distinct()
    )
    results_df = distinct_df.join(components_df, "node").join(
        link_counts_df, "node", "left"
    )
    component = F.coalesce("component", "vec_id")
    return left_join_lookup(
        hashed_df.select("vec_id"),
        skew_join(members_df, results_df, "content"),
        ["vec_id"],
    ).select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _binomial_bound(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the smallest success count that is exceeded with probability at most ``tail_prob``."""
    counts = np.arange(trials + 1)
    log_coefficients = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    pmf = np.exp(
        log_coefficients
        + counts * math.log(success_prob)
        + (trials - counts) * math.log1p(-success_prob)
    )
    return trials - int(np.searchsorted(np.cumsum(pmf[::-1]), tail_prob, "right"))


def _compute_lsh_keys(df: DataFrame, projections: Projections) -> DataFrame:
    """Return each vector's ``content`` hash, ``dimensions``, LSH ``keys`` (one per pass) and ``sketch``."""

    def compute_keys(embeddings: pa.ListArray) -> tuple:
        lengths = pc.list_value_length(embeddings).to_numpy()
        sign_bits = np.empty((len(lengths), projections.passes, KEY_BITS), bool)
        for length in set(lengths.tolist()):
            unit_vectors = _normalize_embeddings(embeddings.filter(lengths == length))
            sign_bits[lengths == length] = (
                np.tensordot(unit_vectors, projections.planes(length), (1, 2)) > 0
            )
        sketches = np.packbits(
            sign_bits[:, :, : projections.sketched_bits].reshape(len(lengths), -1),
            axis=1,
        )
        keys_by_pass = pa.FixedSizeListArray.from_arrays(
            _pack_sign_bits(sign_bits).ravel(), projections.passes
        )
        return lengths, keys_by_pass, [sketch.tobytes() for sketch in sketches]

    schema_ddl = "dimensions int, keys array<long>, sketch binary"
    return with_computed_columns(df, F.col("embedding"), compute_keys, schema_ddl).drop(
        "vec_id", "embedding"
    )


def _rank_by_key(keyed_df: DataFrame) -> DataFrame:
    """Return each vector's ``key`` and ``rank`` per pass, ranked among vectors of the same dimension."""
    exploded_df = keyed_df.select(
        "node", "dimensions", F.posexplode("keys").alias("pass", "key")
    )
    return with_running_totals(
        exploded_df, _RANK_PARTITION_KEYS, ["key", "node"], {"rank": F.lit(1)}
    )


def _assign_tiles(
    ranked_df: DataFrame, projections: Projections, window: int
) -> DataFrame:
    """Split each ranking into blocks and pair each vector with every block its window or prefix bucket overlaps."""

    def to_block(rank: Column) -> Column:
        return F.floor(rank / (window * WINDOWS_PER_BLOCK))

    rank = F.col("rank")
    bucket_keys = [*_RANK_PARTITION_KEYS, "prefix"]
    prefixed_df = ranked_df.withColumn(
        "prefix", F.shiftright("key", KEY_BITS - projections.prefix_bits)
    ).drop("key")
    buckets_df = prefixed_df.groupBy(bucket_keys).agg(
        to_block(F.min(rank)).alias("first"), to_block(F.max(rank)).alias("last")
    )
    block_range = F.sequence(
        F.least("first", to_block(rank - window)),
        F.greatest("last", to_block(rank + window)),
    )
    assigned_df = skew_join(
        prefixed_df, buckets_df.filter(F.col("first") < F.col("last")), bucket_keys
    ).select(
        "node",
        *_RANK_PARTITION_KEYS,
        to_block(rank).alias("home"),
        F.explode(block_range).alias("met")
    )
    return assigned_df.withColumns(
        {"low": F.least("home", "met"), "high": F.greatest("home", "met")}
    ).drop("met")


def _find_candidate_pairs(
    tile: pa.RecordBatch, projections: Projections
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the rows of a tile whose sketches form candidate pairs, and two boolean matrices of those pairs.

    The first marks pairs that share a prefix in this pass and in no earlier one. The second marks window-only
    pairs: the rare ones that a window found although they share no prefix in any pass.
    """
    current_pass, low, high = (
        tile[name][0].as_py() for name in ("pass", "low", "high")
    )
    n_bits = projections.passes * projections.sketched_bits
    home_blocks = tile["home"].to_numpy()
    bits = np.unpackbits(
        utf8_bytes(tile["sketch"])[0].reshape(len(tile), -1), axis=1, count=n_bits
    )
    signs = bits.astype(np.float32) * 2 - 1
    is_candidate = signs @ signs.T >= n_bits - 2 * projections.most_differing
    is_candidate &= (
        ~np.eye(len(tile), dtype=bool)
        if low == high
        else home_blocks[:, None] != home_blocks
    )

    candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
    sign_bits = bits[candidate_rows].reshape(
        len(candidate_rows), projections.passes, projections.sketched_bits
    )
    prefix_pairs = None
    window_pairs = is_candidate[np.ix_(candidate_rows, candidate_rows)]
    for pass_index, prefixes in enumerate(
        _pack_sign_bits(sign_bits[:, :, : projections.prefix_bits]).T
    ):
        same_prefix = prefixes[:, None] == prefixes
        if pass_index == current_pass:
            prefix_pairs = window_pairs & same_prefix
        window_pairs &= ~same_prefix
    selected = np.flatnonzero((prefix_pairs | window_pairs).any(axis=1))
    return (
        tile.take(candidate_rows[selected]),
        prefix_pairs[np.ix_(selected, selected)],
        window_pairs[np.ix_(selected, selected)],
    )


def _prefilter_tiles(tiles: DataFrame, projections: Projections) -> DataFrame:
    """Keep only the tile rows whose full vector is needed to verify a candidate pair."""
    return map_groups(
        tiles,
        _TILE_KEYS,
        lambda tile: _find_candidate_pairs(tile, projections)[0].columns,
        tiles.schema.toDDL(),
    )


def _compared(
    tiles: DataFrame, projections: Projections, threshold: float
) -> DataFrame:
    """Verify candidate pairs by cosine similarity, returning one row per tile and vector.

    ``root`` identifies the vector's component within the tile, ``links`` counts the links attributed to this
    pass, and ``strays`` lists its window-only matches.
    """

    def verify_tile(tile: pa.RecordBatch) -> tuple:
        tile, prefix_pairs, window_pairs = _find_candidate_pairs(tile, projections)
        unit_vectors = _normalize_embeddings(tile["embedding"])
        nodes = tile["node"]
        copies = tile["copies"].to_numpy()
        linked = (unit_vectors @ unit_vectors.T >= threshold) & (
            prefix_pairs | window_pairs
        )
        partners = np.nonzero(linked & window_pairs)[1]
        window_links = pa.StructArray.from_arrays(
            [nodes.take(partners), copies[partners]], ["partner", "copies"]
        )
        window_links_by_node = pa.LargeListArray.from_arrays(
            counts_to_offsets((linked & window_pairs).sum(axis=1)), window_links
        )
        return (
            nodes,
            nodes.take(label_components(linked)),
            (linked & prefix_pairs) @ copies,
            window_links_by_node,
        )

    schema_ddl = "node long, root long, links long, strays array<struct<partner: long, copies: long>>"
    return map_groups(tiles, _TILE_KEYS, verify_tile, schema_ddl)


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of the same dimension, rescaling them first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pack_sign_bits(sign_bits: np.ndarray) -> np.ndarray:
    """Pack the sign bits into one integer per vector and pass, with the first hyperplane's bit most significant."""
    return sign_bits @ (1 << np.arange(sign_bits.shape[-1])[::-1])
