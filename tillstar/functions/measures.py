"""Measures and business rules shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"
WORST_SCORE = 1
HIGHEST_LOW_SCORE = 2
BEST_SCORE = 5


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pass_or_fail(failed: Column) -> Column:
    """Map a failure condition to a test status. A null condition, such as a ratio over zero rows, passes."""
    return F.when(failed, "fail").otherwise("pass")


def is_valid_score() -> Column:
    """Check whether ``review_score`` is in the valid range. The exports also contain nulls, 0 and 10."""
    return F.col("review_score").between(WORST_SCORE, BEST_SCORE)


def is_low_score() -> Column:
    """Check whether ``review_score`` indicates a dissatisfied buyer. Assumes the score is valid."""
    return F.col("review_score") <= HIGHEST_LOW_SCORE
