"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with path length. Each step is an aggregation and a join, both of
which spread a high-degree node's edges across tasks. Edges are also contracted within each partition between
iterations, which eliminates most iterations for the many small components found in real data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.session import written

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and that component's ``size``.

    ``nodes`` must have one column with no duplicates. ``edges`` must have two columns and is treated as undirected.
    """
    src, dst = edges.columns
    parent_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    parent_edges = written(_contract_within_partitions(parent_edges))
    while not _is_star_forest(parent_edges):
        parent_edges = written(
            _contract_within_partitions(_small_star(_large_star(parent_edges)))
        )

    roots = parent_edges.withColumnRenamed("parent", "component")
    component_sizes = roots.groupBy("component").agg((F.count("*") + 1).alias("size"))
    labelled_nodes = (
        nodes.toDF("node")
        .join(roots, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return skew_join(labelled_nodes, component_sizes, "component").fillna({"size": 1})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    )
    return (
        skew_join(edges, min_neighbours, "parent")
        .select("node", F.coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        skew_join(edges, min_neighbours, "node")
        .select(child, "smallest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        "node", F.lit(1).alias("up"), F.lit(0).alias("down")
    ).union(edges.select("parent", F.lit(0), F.lit(1)))
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("ties"))
        .filter(F.col("ties") > 1)
        .isEmpty()
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges, in chunks of bounded size, into stars with the same connectivity.

    The helpers are nested so that they are serialised with the task and executors do not need to import this package.
    """

    def build_stars(edge_table: pa.Table) -> pa.RecordBatch:
        node_ids = pc.unique(
            pa.chunked_array([*edge_table["node"].chunks, *edge_table["parent"].chunks])
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(edge_table[column], node_ids).to_numpy()
                for column in ("node", "parent")
            ]
        )
        root = np.arange(len(node_ids))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        leaves = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "parent": node_ids.take(root[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
                yield build_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)
