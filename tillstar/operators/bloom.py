"""A blocked Bloom filter stored as a DataFrame of 64-bit words, so that it can scale beyond a single machine.

Each key sets all its bits in one word, so building takes one aggregation and probing takes one join. Filters with
the same number of words can be merged with ``bit_or``. At 16 bits per key, the false positive rate is about 0.5%.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint

ROWS_PER_WORD = 4
# Size of a broadcast filter: 32 MB of bits, regardless of the input size.
BROADCAST_WORDS = 2**22
_BITS_SET_PER_KEY = 6


def estimate_num_words(row_count: int) -> int:
    """Return the number of words needed for up to ``row_count`` distinct rows."""
    return row_count // ROWS_PER_WORD + 1


def build_bloom_filter(
    df: DataFrame, columns: Sequence[str], num_words: int
) -> DataFrame:
    """Build a Bloom filter on ``columns`` and return its non-zero words as ``word`` (the index) and ``bits``."""
    return (
        _with_word_and_mask(df, columns, num_words)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )


def with_maybe_seen(
    df: DataFrame, columns: Sequence[str], bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Add ``maybe_seen``, which is false only for rows that are definitely not in the filter."""
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return (
        _with_word_and_mask(df, columns, num_words)
        .join(bloom_filter, "word", "left")
        .select(*df.columns, all_bits_set.alias("maybe_seen"))
    )


def bloom_prefilter(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` without shuffling it. Rows that match ``reference_df`` on ``columns`` are always kept.

    The false positive rate is about 1 in 200 with 16 million reference keys and 1 in 8 with 50 million. Beyond
    that, the filter saturates: it stays correct but no longer prunes effectively.
    """
    bloom_filter = F.broadcast(
        build_bloom_filter(reference_df, columns, BROADCAST_WORDS)
    )
    return (
        with_maybe_seen(df, columns, bloom_filter, BROADCAST_WORDS)
        .filter("maybe_seen")
        .drop("maybe_seen")
    )


def _with_word_and_mask(
    df: DataFrame, columns: Sequence[str], num_words: int
) -> DataFrame:
    digest = fingerprint(*columns).high
    one = F.lit(1).cast("long")
    bit_masks = [
        F.call_function(
            "shiftleft", one, F.pmod(F.hash("digest", F.lit(seed)), F.lit(64))
        )
        for seed in range(_BITS_SET_PER_KEY)
    ]
    return df.withColumn("digest", digest).withColumns(
        {
            "word": F.pmod("digest", F.lit(num_words)),
            "mask": reduce(Column.bitwiseOR, bit_masks),
        }
    )
