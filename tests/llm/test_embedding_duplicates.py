import math

import numpy as np
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    SAMPLE_SCALE,
    find_connected_components,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path
from tillstar.llm import embedding_duplicates
from tillstar.llm.embedding_duplicates import Projections, embedding_duplicate_groups
from tillstar.llm.queries import near_duplicate_vectors
from tillstar.session import create_local_df


def create_vectors_df(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = np.array([vector for _, vector in rows], float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    components = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(degree), components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_sample_vector_groups_match_brute_force(spark):
    expected = brute_force_groups(read_sample_rows("embeddings", "vec_id", "embedding"))
    assert_rows_equal(
        near_duplicate_vectors(spark, get_dataset_path(SAMPLE_SCALE)), expected
    )


def test_finds_all_edges_in_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 32))
    vectors[:500] = vectors[0] + 0.2 * rng.standard_normal((500, 32))
    vectors[500:800] = vectors[7]
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist()))
    assert_rows_equal(
        embedding_duplicate_groups(
            create_vectors_df(spark, rows), recall=1 - 1e-9, window=8
        ),
        brute_force_groups(rows),
    )


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    rows = []
    for pair_id in range(3000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        cosine = 0.9501 if pair_id % 3 else 0.9499
        rows += [
            (2 * pair_id, list(base)),
            (
                2 * pair_id + 1,
                list(cosine * base + (1 - cosine**2) ** 0.5 * orthogonal),
            ),
        ]
    result = embedding_duplicate_groups(
        create_vectors_df(spark, rows), recall=0.9, window=8
    )
    degrees = dict(result.select("vec_id", "n_links").collect())
    assert all(
        degrees[2 * pair_id] == degrees[2 * pair_id + 1] <= bool(pair_id % 3)
        for pair_id in range(3000)
    )
    assert sum(degrees.values()) >= 0.9 * 4000


def test_only_near_duplicate_vectors_are_shuffled_and_only_once(spark, monkeypatch):
    shuffled_nodes = []
    original_compare = embedding_duplicates._compared

    def compare_spy(tiles_df, *args):
        shuffled_nodes.extend(node for (node,) in tiles_df.select("node").collect())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_compared", compare_spy)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 256))
    vectors[50:100] = vectors[:50] + 0.1 * rng.standard_normal((50, 256))
    rows = list(enumerate(vectors.tolist()))
    assert_rows_equal(
        embedding_duplicate_groups(create_vectors_df(spark, rows), window=8),
        brute_force_groups(rows),
    )
    assert sorted(shuffled_nodes) == list(range(100))


def test_sketch_hamming_threshold_is_minimal_for_target_recall():
    projections = Projections.for_recall(50_000, 64, 0.95, 0.999)
    mismatch_prob = math.acos(0.95) / math.pi
    n_bits = projections.passes * projections.sketched_bits
    distance_pmf = [
        math.comb(n_bits, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n_bits - k)
        for k in range(n_bits + 1)
    ]
    assert (
        sum(distance_pmf[projections.most_differing + 1 :])
        <= 1e-5
        < sum(distance_pmf[projections.most_differing :])
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
    ]
    duplicate_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e298]),
        (23, [1e-300, 0.0]),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, unmatched_rows + duplicate_rows),
        "node",
        "copies",
        "kept",
        "pass",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows
    ]
    assert_rows_equal(embedding_duplicate_groups(df), expected)


def test_rows_with_same_id_are_treated_as_one_vector(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.01]),
        (1, None),
        (2, [1.0, 0.02]),
        (3, [0.0, 1.0]),
        (4, [1.0, None, 0.02]),
    ]
    expected = [
        *[(1, 1, 1, True)] * 3,
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    assert_rows_equal(
        embedding_duplicate_groups(create_vectors_df(spark, rows)), expected
    )


def test_empty_input(spark):
    assert embedding_duplicate_groups(create_vectors_df(spark, [])).collect() == []


def test_prefix_bits_and_passes_grow_with_vector_count():
    small, large = (
        Projections.for_recall(n_vectors, 64, 0.95, 0.999)
        for n_vectors in (10**4, 10**9)
    )
    assert (small.prefix_bits, large.prefix_bits) == (
        8,
        24,
    ) and small.passes < large.passes < 100
