"""Holdout splitting and stratified sampling of labeled documents for classifier training."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_SAMPLING_BUCKETS = 2**40


def held_out() -> Column:
    """Return a predicate for the deterministic one-third holdout set. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def stratified_sample(
    examples_df: DataFrame,
    sample_size: int,
    featurize: Callable[[DataFrame], DataFrame],
) -> tuple[pa.Table, dict]:
    """Return up to ``sample_size`` examples (``doc_id``, ``label``) and the per-label counts of the full input.

    Each label gets an equal quota so that rare classes are represented. Sampling by id hash makes the result
    independent of partitioning. ``featurize`` must add only columns of bounded size; ``text`` is never collected
    to the driver. Rows with a null label are dropped and the sample is deduplicated.
    """
    labeled_df = examples_df.dropna(subset="label")
    label_counts = dict(labeled_df.groupBy("label").count().take(sample_size + 1))
    if len(label_counts) > sample_size:
        raise ValueError(f"A sample of {sample_size} cannot hold every label.")
    labels = F.lit(list(label_counts)).cast(
        ArrayType(labeled_df.schema["label"].dataType)
    )
    fractions = F.lit(
        [sample_size / len(label_counts) / count for count in label_counts.values()]
    ).cast("array<double>")
    fraction = F.map_from_arrays(labels, fractions)[F.col("label")]
    normalized_hash = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    sampled_df = (
        featurize(labeled_df.filter(normalized_hash < fraction)).drop("text").distinct()
    )
    return (
        sampled_df.orderBy(F.hash("doc_id"), *sampled_df.columns)
        .limit(sample_size)
        .toArrow(),
        label_counts,
    )
