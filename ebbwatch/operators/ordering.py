"""Running sums, minima and maxima over groups of any size.

A window function processes each group in a single task. To avoid that, large groups are split into
ordered slices. Each slice is windowed separately, then combined with the aggregates of preceding
slices from a table with one row per slice. Exact ranks, curves and quantiles are built on this.

For a measure named ``x``, each transformation adds ``x_before``, aggregated over the group's
preceding rows, and ``x_overall``, aggregated over the whole group. Group columns must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.session import checkpoint_dataframe

_SLICE_COLUMN = "slice_no"

Order = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges partial aggregates."""

    value: Column
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def running_sum(column_name: str) -> RunningAggregate:
    """Define a running sum of a column, which is 0 when there are no preceding rows."""
    return RunningAggregate(F.col(column_name), F.sum, _null_safe_add)


def row_count() -> RunningAggregate:
    """Define a running row count, which gives each row's zero-based position."""
    return RunningAggregate(F.lit(1), F.sum, _null_safe_add)


def running_min(column_name: str) -> RunningAggregate:
    """Define a running minimum of a column, which is null when there are no preceding rows."""
    return RunningAggregate(F.col(column_name), F.min, F.least)


def running_max(column_name: str) -> RunningAggregate:
    """Define a running maximum of a column, which is null when there are no preceding rows."""
    return RunningAggregate(F.col(column_name), F.max, F.greatest)


def running_in_task(
    rows: DataFrame, group: Sequence[str], order: Order, /, **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates using a plain window. Each group must fit in a single task."""
    window = Window.partitionBy(*group).orderBy(*order)
    running_columns = {}
    for name, (value, aggregate, merge) in measures.items():
        running_columns[f"{name}_before"] = merge(
            F.lit(None), aggregate(value).over(_preceding_rows_frame(window))
        )
        running_columns[f"{name}_overall"] = aggregate(value).over(
            _unbounded_frame(window)
        )
    return rows.withColumns(running_columns)


def with_running_aggregates_by_slice(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    slice_no: Column,
    /,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using the given slices. ``slice_no`` must be non-decreasing in ``order``."""
    sliced = rows.withColumn(_SLICE_COLUMN, slice_no)
    slice_keys = [*group, _SLICE_COLUMN]
    slice_aggregates = sliced.groupBy(*slice_keys).agg(
        *(
            aggregate(value).alias(name)
            for name, (value, aggregate, _) in measures.items()
        )
    )
    slice_measures = {
        name: measure._replace(value=F.col(name)) for name, measure in measures.items()
    }
    prefix_aggregates = running_in_task(
        slice_aggregates, group, [_SLICE_COLUMN], **slice_measures
    ).drop(*measures)

    slice_window = _preceding_rows_frame(
        Window.partitionBy(*slice_keys).orderBy(*order)
    )
    running_columns = {
        f"{name}_before": merge(
            F.col(f"{name}_before"), aggregate(value).over(slice_window)
        )
        for name, (value, aggregate, merge) in measures.items()
    }
    return (
        sliced.join(prefix_aggregates, slice_keys)
        .withColumns(running_columns)
        .drop(_SLICE_COLUMN)
    )


def running_in_ranges(
    rows: DataFrame, group: Sequence[str], order: Order, /, **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates, using range partitioning to balance slices for any value distribution."""
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries vary between evaluations, so checkpoint to keep slice assignments stable.
    return with_running_aggregates_by_slice(
        checkpoint_dataframe(partitioned),
        group,
        order,
        F.col(_SLICE_COLUMN),
        **measures,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
