"""Running totals, lags and exact quantiles over groups too large for a single task.

A plain window sends each group, or the whole table if ungrouped, to one task. These operators range-partition
the rows evenly, apply the window within each partition, and carry one row of state from each partition to the
next. The ``order_by`` columns sort ascending and must uniquely identify a row within its group.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint

_SLICE = "_slice"
_LAST = "_last"
_GROUP = "_group"
_STATE = "_state"
_HANDED = "_handed"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total of each non-null amount, up to and including the current row."""
    running_window = _partition_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    partitioned_df = _slice(df, group_by, order_by, local_sums)
    cross_partition_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    offsets = F.struct(
        *[
            F.sum(F.col(_STATE)[name]).over(cross_partition_window).alias(name)
            for name in amounts
        ]
    )
    last_rows = _get_partition_last_rows(
        partitioned_df, group_by, F.struct(*amounts)
    ).withColumn(_STATE, offsets)
    totals = {
        name: F.col(name) + F.coalesce(F.col(_HANDED)[name], F.lit(0))
        for name in amounts
    }
    return (
        _carry_across_partitions(partitioned_df, last_rows, group_by)
        .withColumns(totals)
        .drop(_HANDED)
    )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row."""
    state = F.struct(*columns)
    partitioned_df = _slice(
        df,
        group_by,
        order_by,
        {"previous": F.lag(state).over(_partition_window(group_by, order_by))},
    )
    with_carryover = _carry_across_partitions(
        partitioned_df,
        _get_partition_last_rows(partitioned_df, group_by, state),
        group_by,
    )
    return with_carryover.withColumn("previous", F.coalesce("previous", _HANDED)).drop(
        _HANDED
    )


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each non-null group's ``value_count`` n and, for each quantile q, the value at rank ceil(q * n)."""
    histogram = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_histogram = with_running_totals(
        histogram, [group_col], [value_col], {"_reached": F.col("_rows")}
    )
    group_sizes = cumulative_histogram.groupBy(group_col).agg(
        F.sum("_rows").alias("value_count")
    )
    quantile_exprs = [
        histogram_quantile(
            fraction, value_col, F.col("_reached"), F.col("value_count")
        ).alias(name)
        for name, fraction in quantiles.items()
    ]
    return (
        skew_join(cumulative_histogram, group_sizes, group_col)
        .groupBy(group_col, "value_count")
        .agg(*quantile_exprs)
    )


def histogram_quantile(
    quantile: Fraction, value_col: str, cumulative_count: Column, total_count: Column
) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(quantile * total_count), using integer arithmetic."""
    return F.min(
        F.when(
            cumulative_count * quantile.denominator >= total_count * quantile.numerator,
            F.col(value_col),
        )
    )


def _partition_window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)


def _group_key(group_by: Sequence[str]) -> Column:
    return F.struct(*group_by) if group_by else F.lit(0)


def _slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_exprs: Mapping[str, Column],
) -> DataFrame:
    """Range-partition ``df``, add ``window_exprs`` and flag each group's last row within each partition.

    Range bounds are sampled, so the result is checkpointed to give every consumer the same partitioning.
    """
    is_last = F.lead(_SLICE).over(_partition_window(group_by, order_by)).isNull()
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return checkpoint(partitioned_df.withColumns({**window_exprs, _LAST: is_last}))


def _get_partition_last_rows(
    partitioned_df: DataFrame, group_by: Sequence[str], state: Column
) -> DataFrame:
    """Return the group and state of each partition's last row. Only that group can continue into the next partition."""
    group_state = F.struct(_group_key(group_by).alias(_GROUP), state.alias(_STATE))
    return (
        partitioned_df.filter(_LAST)
        .groupBy(_SLICE)
        .agg(F.max(group_state).alias("end"))
        .select(_SLICE, "end.*")
    )


def _carry_across_partitions(
    partitioned_df: DataFrame, last_rows: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Attach the previous partition's final state to rows whose group spans the partition boundary.

    ``last_rows`` has at most one row per shuffle partition, so the unpartitioned window and the broadcast stay small.
    """
    previous_states = last_rows.select(
        _SLICE,
        F.lag(F.struct(_GROUP, _STATE)).over(Window.orderBy(_SLICE)).alias(_HANDED),
    )
    is_same_group = F.col(_HANDED)[_GROUP] == _group_key(group_by)
    return (
        partitioned_df.join(F.broadcast(previous_states), _SLICE)
        .withColumn(_HANDED, F.when(is_same_group, F.col(_HANDED)[_STATE]))
        .drop(_SLICE, _LAST)
    )
