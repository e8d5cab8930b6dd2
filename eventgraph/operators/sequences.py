"""Time-ordered window operators that avoid processing a key's entire history in one task.

A hot key's rows are partitioned into time slices. State is passed between slices separately, as
one or two rows per slice. Callers pre-aggregate to a few rows per key and second, so the size of a
slice is bounded regardless of how many log rows its key has. Times must be non-null.

Where an operator takes a ``key_source``, it is either precomputed hot keys or a cheaper DataFrame
with the same key columns to detect them from, usually the scan upstream of the aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    sequence,
    struct,
    when,
)

from eventgraph.functions.times import DAY, period_index
from eventgraph.operators.joins import SALT, HotKeys, KeySource

SLICE = "_slice"
SLICE_SECONDS = DAY

type Fold = Callable[[str], Column]


def explode_time_slices(start: Column | str, end: Column | str) -> Column:
    """Generate one row per time slice from ``start`` to ``end``, inclusive."""
    return explode(
        sequence(period_index(start, SLICE_SECONDS), period_index(end, SLICE_SECONDS))
    )


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], time_col: str, key_source: KeySource
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a time slice column (null for ordinary keys), and a hot key predicate."""
    hot_keys = HotKeys.of(df, keys, key_source)
    slice_index = when(col(SLICE) > 1, period_index(time_col, SLICE_SECONDS))
    return (
        hot_keys.with_parts(df, SLICE).withColumn(SLICE, slice_index),
        col(SLICE).isNotNull(),
    )


def add_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    key_source: KeySource = None,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, like ``lag`` and ``lead`` per key.

    ``order_by`` is the time column followed by tie-breakers that make the ordering unique. Only the
    first and last row of each slice go through a second window that spans slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    shifts = [(f"previous_{column}", lag(column), "_first") for column in previous]
    shifts += [(f"next_{column}", lead(column), "_last") for column in following]
    sliced, is_hot = _slice_hot_keys(df, keys, order_by[0], key_source)
    shifted = sliced.withColumns(
        {
            "_first": lag(order_by[0]).over(slice_window).isNull(),
            "_last": lead(order_by[0]).over(slice_window).isNull(),
            **{name: shift.over(slice_window) for name, shift, _ in shifts},
        }
    )
    is_boundary = is_hot & expr("_first OR _last")
    boundary_rows = shifted.where(is_boundary).withColumns(
        {
            name: when(col(boundary_flag), shift.over(key_window)).otherwise(col(name))
            for name, shift, boundary_flag in shifts
        }
    )
    return (
        shifted.where(~is_boundary)
        .unionByName(boundary_rows)
        .drop(SLICE, "_first", "_last")
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Fold, Column]],
    include_current: bool = True,
    key_source: KeySource = None,
) -> DataFrame:
    """Add running aggregates per key, given as ``name: (F.sum | F.min | F.max, value)``.

    ``order_by`` is the time column followed by tie-breakers that make the ordering unique. Each
    slice is seeded with one extra row that holds the aggregate of all earlier slices.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    sliced, is_hot = _slice_hot_keys(
        df.withColumns(values), keys, order_by[0], key_source
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.where(is_hot)
        .groupBy(*keys, SLICE)
        .agg(*[agg.alias(name) for name, agg in agg_exprs.items()])
        .withColumns({name: agg.over(preceding) for name, agg in agg_exprs.items()})
        .dropna(how="all", subset=list(aggregates))
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(running_window) for name, agg in agg_exprs.items()}
        )
        .where(col(order_by[0]).isNotNull())
        .drop(SLICE)
    )


def add_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates over a window from ``lookback`` seconds earlier to each row's time.

    Rows near the end of a slice are replicated into the next. The cost per row grows with
    ``lookback``; for sums over long windows, subtract :func:`add_running_aggregates` totals.
    """
    window = (
        Window.partitionBy(*keys, SLICE).orderBy(time_col).rangeBetween(-lookback, 0)
    )
    return (
        df.withColumn(SLICE, explode_time_slices(time_col, col(time_col) + lookback))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .where(col(SLICE) == period_index(time_col, SLICE_SECONDS))
        .drop(SLICE)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    max_age: int,
    min_age: int = 0,
) -> DataFrame:
    """Join each left row to its key's latest right row aged ``min_age`` to ``max_age`` seconds.

    Ties within a second resolve to the right row whose other columns sort first. Unmatched left
    rows get nulls. ``left`` needs no pre-aggregation: a skewed slice is salted, and its right rows,
    at most one per second, are replicated to every salt bucket.
    """
    right_cols = [
        right_time,
        *(c for c in right.columns if c != right_time and c not in keys),
    ]
    left_sliced = left.withColumn(SLICE, period_index(left_time, SLICE_SECONDS))
    right_sliced = (
        right.groupBy(*keys, right_time)
        .agg(F.min(struct(*right_cols)).alias("_mark"))
        .withColumn(left_time, col(right_time) + min_age)
        .withColumn(SLICE, explode_time_slices(left_time, col(right_time) + max_age))
        .drop(right_time)
    )
    hot_keys = HotKeys.of(left_sliced, [*keys, SLICE])
    running_window = (
        Window.partitionBy(*keys, SLICE, SALT)
        .orderBy(left_time, col("_mark").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = col("_latest")
    in_range = latest[right_time] >= col(left_time) - max_age
    return (
        hot_keys.scatter(left_sliced)
        .unionByName(hot_keys.replicate(right_sliced), allowMissingColumns=True)
        .withColumn("_latest", last("_mark", ignorenulls=True).over(running_window))
        .where("_mark IS NULL")
        .select(
            *left.columns,
            *[when(in_range, latest[name]).alias(name) for name in right_cols],
        )
    )
