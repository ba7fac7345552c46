"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A run of ``k`` words is an anchor if, of its inner runs of ``s`` words, the first or the last hashes lowest.
That depends on nothing outside the run, so a passage has the same anchors wherever it is copied to. About
``2 / (k - s + 1)`` of all runs are anchors, and every passage of ``2k - s - 1`` words holds one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import WORD_PATTERN
from tillstar.operators.joins import skew_join

ANCHOR_WORDS, INNER_WORDS = 7, 2


def extract_anchors(
    text: Column, k: int = ANCHOR_WORDS, s: int = INNER_WORDS
) -> Column:
    """The anchors of the whole text in order, each with the ``position`` of its first word, from 0, and its ``hash``.

    A tie for the lowest hash counts for the edge. A text too short to have an anchor is one anchor as a whole,
    and a null text or one without words has none.
    """
    return _select_syncmers(
        text,
        k,
        s,
        lambda position, value: F.struct(
            position.alias("position"), value.alias("hash")
        ),
    )


def fingerprint(text: Column, k: int = ANCHOR_WORDS, s: int = INNER_WORDS) -> Column:
    """The sorted distinct hashes of a text's :func:`anchors`. Never null, and equal for equal texts."""
    return F.sort_array(
        F.array_distinct(_select_syncmers(text, k, s, lambda position, value: value))
    )


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers separated by spaces."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), " ")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints; 1 if both are empty."""
    total = F.size(first) + F.size(second)
    shared = F.size(F.array_intersect(first, second))
    return _evaluate_once(
        shared, lambda count: F.coalesce(F.try_divide(count, total - count), F.lit(1.0))
    )


def find_aligned_matches(documents: DataFrame, least_anchors: int = 2) -> DataFrame:
    """Where each document (``doc_id``, ``text``) lines up with the earliest documents that hold its anchors.

    Each anchor is matched with its first occurrence only, so the work stays linear however common it is. Matches
    with one ``source_id`` at one distance form a row: the words from ``start`` up to ``end`` lie at
    ``source_start`` there, as ``n_anchors`` anchors show. A short text's single anchor counts as ``k`` words long.
    Rows without id or words match nothing, repeated rows count once, and other columns are ignored.
    """
    found = documents.dropna(subset="doc_id").select(
        "doc_id", F.inline(extract_anchors(F.col("text")))
    )
    place = F.struct("doc_id", "position")
    firsts = found.groupBy("hash").agg(
        F.min(place).alias("first"), F.max("doc_id").alias("last")
    )
    shared = firsts.filter(F.col("first.doc_id") < F.col("last")).drop("last")
    matches = skew_join(found, shared, "hash", "inner").filter(
        F.col("first.doc_id") < F.col("doc_id")
    )
    distance = (F.col("position") - F.col("first.position")).alias("distance")
    aligned = matches.groupBy(
        "doc_id", F.col("first.doc_id").alias("source_id"), distance
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + ANCHOR_WORDS).alias("end"),
        F.min("first.position").alias("source_start"),
        F.count_distinct("position").alias("n_anchors"),
    )
    return aligned.filter(F.col("n_anchors") >= least_anchors).drop("distance")


def _select_syncmers(
    text: Column, k: int, s: int, describe: Callable[[Column, Column], Column]
) -> Column:
    if not 0 < s < k:
        raise ValueError(
            "An inner run must have at least one word, and fewer than an anchor."
        )
    last = k - s
    covering = [*range(0, last, s), last]

    def closed(inner: Column, start: Column) -> Column:
        edge = F.least(inner[start], inner[start + last])
        return edge <= F.least(
            inner[start], *[inner[start + step] for step in range(1, max(last, 2))]
        )

    def of_inner(inner: Column) -> Column:
        starts = F.filter(
            _window_starts(inner, last + 1), lambda start: closed(inner, start)
        )
        return F.transform(
            starts,
            lambda start: describe(
                start, F.xxhash64(*[inner[start + i] for i in covering])
            ),
        )

    def of_words(words: Column) -> Column:
        inner = F.transform(
            _window_starts(words, s),
            lambda start: F.xxhash64(*[words[start + step] for step in range(s)]),
        )
        whole = F.array(describe(F.lit(0), F.xxhash64(words)))
        return _evaluate_once(
            _evaluate_once(inner, of_inner),
            lambda found: F.when(
                (F.size(found) == 0) & (F.size(words) > 0), whole
            ).otherwise(found),
        )

    return _evaluate_once(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0),
        of_words,
    )


def _window_starts(values: Column, width: int) -> Column:
    """The index of the first element of each run of ``width`` elements."""
    return F.when(
        F.size(values) >= width, F.sequence(F.lit(0), F.size(values) - width)
    ).otherwise(F.array())


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Named directly inside a lambda, it would be computed again for every element."""
    return F.transform(F.array(value), body)[0]
