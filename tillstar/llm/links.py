"""Build connected components from the matches found by tasks, using one edge per member instead of one per pair."""

import numpy as np
from pyspark.sql import DataFrame

from tillstar.operators.components import EDGES_PER_CONTRACTION, connected_components
from tillstar.session import written


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        min_labels = np.minimum(min_labels, labels)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def find_linked_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and the component's ``size``.

    Edges are repartitioned to about ``EDGES_PER_CONTRACTION`` per partition, which avoids most contraction passes.
    """
    stored_edges = written(edges)
    return connected_components(
        nodes.distinct(),
        stored_edges.repartition(stored_edges.count() // EDGES_PER_CONTRACTION + 1),
    )
