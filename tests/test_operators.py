import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, settings
from tillstar.operators.checks import (
    not_mostly_null,
    not_null,
    repeated_values,
    run_checks,
    unique,
    unique_combination,
)
from tillstar.operators.ordered import (
    exact_quantiles,
    with_running_totals,
    with_previous_row,
)
from tillstar.operators.versions import upsert
from tillstar.session import create_local_df


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a hot key (half the rows), a null key and many rare keys, using many shuffle partitions."""
    rng = random.Random(3)
    groups = ["hot"] * 30 + [None] * 10 + list("abcdefghijklmnopqrst")
    rows = [(rng.choice(groups), i, rng.randint(-5, 40)) for i in range(600)]
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with settings(spark, many_partitions_conf):
        yield create_local_df(spark, rows, "g string, n long, v long")


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_running_totals_match_window_aggregates(skewed, group_by):
    window = Window.partitionBy(*group_by).orderBy("n")
    expected = skewed.select("*", F.sum("v").over(window), F.count("*").over(window))
    assert_rows_equal(
        with_running_totals(
            skewed, group_by, ["n"], {"total": F.col("v"), "rank": F.lit(1)}
        ),
        expected,
    )


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_previous_row_matches_window_lag(skewed, group_by):
    expected = skewed.select(
        "n", F.lag("v").over(Window.partitionBy(*group_by).orderBy("n"))
    )
    assert_rows_equal(
        with_previous_row(skewed, group_by, ["n"], ["v"]).select("n", "previous.v"),
        expected,
    )


def test_exact_quantiles_match_per_group_sort(skewed):
    values = dict(
        skewed.dropna().groupBy("g").agg(F.sort_array(F.collect_list("v"))).collect()
    )
    expected = [
        (g, len(vs), vs[(len(vs) - 1) // 2], vs[(9 * len(vs) - 1) // 10])
        for g, vs in values.items()
    ]
    assert_rows_equal(
        exact_quantiles(
            skewed, "g", "v", {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
        ),
        expected,
    )


def test_upsert_applies_null_updates_and_rejects_duplicate_keys(spark):
    def make_df(*rows):
        return create_local_df(spark, rows, "k int, v string")

    target_df = make_df((1, "kept"), (2, "old"))
    assert_rows_equal(
        upsert(target_df, make_df((2, None), (3, "new")), ["k"]),
        [(1, "kept"), (2, None), (3, "new")],
    )
    with pytest.raises(Exception, match="hold a key twice"):
        upsert(target_df, make_df((2, "a"), (2, "b")), ["k"]).collect()


def test_unique_ignores_nulls_while_unique_combination_treats_them_as_equal(spark):
    rows = [
        (None, None),
        (None, None),
        ("", None),
        (None, ""),
        ("a:b", "c"),
        ("a", "b:c"),
        ("a", ""),
    ]
    checks = [unique("x"), not_null("x"), unique_combination("x", "y")]
    df = create_local_df(spark, rows, "x string, y string")
    result_df = run_checks({"t": df}, {"t": checks}).select("test_name", "failures")
    assert_rows_equal(
        result_df, [("unique", 1), ("not_null", 3), ("unique_combination", 1)]
    )
    assert_rows_equal(repeated_values(df, "x"), [("x", "a", 2)])


def test_exactly_half_null_passes(spark):
    df = create_local_df(
        spark,
        [(None, None), (None, None), ("", None), (" ", "x")],
        "half string, most string",
    )
    assert_rows_equal(
        not_mostly_null(df), [("half", 4, 2, 0.5, "pass"), ("most", 4, 3, 0.75, "fail")]
    )
