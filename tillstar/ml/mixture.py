"""Cluster short texts, or any sets of terms, with a mixture of multinomials fitted by EM (Nigam et al., 2000).

The model assigns one topic per document, which suits short comments better than latent Dirichlet allocation.
No terms are dropped: hashing them into buckets bounds the model size regardless of the vocabulary size.
In each iteration, tasks compute expected counts per bucket and topic, and Spark sums them. The task functions
are nested so that executors do not need to import this package.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.ml.common import SEED

SMOOTHING = 0.1
NUM_HASH_BUCKETS = 2**18


def slot_of(term: Column) -> Column:
    """Return the hash bucket (slot) of a term."""
    return F.pmod(F.hash(term), F.lit(NUM_HASH_BUCKETS))


@dataclass(frozen=True)
class TopicMixture:
    """Topic model with a ``counts`` matrix of one row per bucket in the sorted ``slots`` and one column per topic.

    Each input document is a row with a ``slots`` array of distinct hash buckets. Only buckets in use are stored.
    """

    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, num_topics: int, num_iterations: int
    ) -> "TopicMixture":
        """Fit the model with EM, initialised from random perturbations of the overall term frequencies."""
        frequencies = (
            documents.select(F.explode("slots").alias("slot")).groupBy("slot").count()
        )
        slots, counts = map(np.array, frequencies.toArrow().sort_by("slot").columns)
        initial_weights = np.random.default_rng(SEED).dirichlet(
            [100.0] * num_topics, len(slots)
        )
        model = cls(slots, initial_weights * counts[:, None] + SMOOTHING)
        for _ in range(num_iterations if len(slots) else 0):
            model = model._improved(documents)
        return model

    def assign(self, documents: DataFrame) -> DataFrame:
        """Replace ``slots`` with the most likely ``topic``. Only valid for documents the model was fitted on."""
        e_step = self._weigher()

        def with_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *_, posteriors = e_step(batch["slots"])
                yield batch.append_column(
                    "topic", pa.array(posteriors.argmax(axis=0), pa.int32())
                ).drop_columns("slots")

        return documents.mapInArrow(
            with_topic, documents.drop("slots").withColumn("topic", F.lit(0)).schema
        )

    def _improved(self, documents: DataFrame) -> "TopicMixture":
        e_step, (num_slots, num_topics) = self._weigher(), self.counts.shape
        topic_cols = [f"topic_{topic}" for topic in range(num_topics)]

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((num_topics, num_slots))
            for batch in batches:
                doc_idx, term_idx, posteriors = e_step(batch["slots"])
                counts += [
                    np.bincount(term_idx, posterior[doc_idx], num_slots)
                    for posterior in posteriors
                ]
            nonzero_idx = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [nonzero_idx, *counts[:, nonzero_idx]], ["term", *topic_cols]
            )

        schema = ", ".join(["term long", *[f"{name} double" for name in topic_cols]])
        totals = (
            documents.select("slots")
            .mapInArrow(compute_expected_counts, schema)
            .groupBy("term")
            .sum(*topic_cols)
            .toArrow()
        )
        return TopicMixture(
            self.slots, np.column_stack(totals.sort_by("term").columns[1:]) + SMOOTHING
        )

    def _weigher(
        self,
    ) -> Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        slots = self.slots
        term_log_probs = np.log(self.counts / self.counts.sum(axis=0)).T

        def e_step(
            documents: pa.ListArray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return each term's document index and model row index, plus the topics-by-documents posterior matrix."""
            doc_idx = documents.value_parent_indices().to_numpy()
            term_idx = np.searchsorted(slots, documents.flatten())
            log_likelihoods = np.array(
                [
                    np.bincount(doc_idx, log_probs[term_idx], len(documents))
                    for log_probs in term_log_probs
                ]
            )
            likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            return doc_idx, term_idx, likelihoods / likelihoods.sum(axis=0)

        return e_step
