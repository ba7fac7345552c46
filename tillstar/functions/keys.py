"""Hash expressions for surrogate keys, row fingerprints, checksums and sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder and field separator for surrogate keys.
# Changing either changes every key, so incremental tables would reinsert all their rows.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns concatenated in order. Never null; nulls and empty strings hash differently.

    The separator is not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the columns as a (``high``, ``low``) struct, to avoid shuffling wide rows.

    It is as wide as a surrogate key but has no separator ambiguity. The probability of any collision among
    a trillion distinct rows is about one in 10**15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *[F.isnull(name) for name in columns]]
    return F.struct(
        *[F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def signature(*columns: str) -> Column:
    """Aggregate ``columns`` into a checksum string that is independent of row order, or null if there are no rows."""
    digest = F.sum(fingerprint(*columns).high.cast("decimal(20,0)"))
    return F.concat(F.count("*").cast("string"), F.lit(":"), digest.cast("string"))


def in_hash_sample(column: str, sampled_buckets: int) -> Column:
    """Check whether an ID is in a deterministic sample of ``sampled_buckets`` out of 16, by its first MD5 digit."""
    return (
        F.conv(F.substring(F.md5(column), 1, 1), 16, 10).cast("int") < sampled_buckets
    )
