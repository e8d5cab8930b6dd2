"""Operators on intervals from ``start_time`` to ``end_time``, both inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, try_add, when

from eventgraph.operators.joins import HotKeys, lookup
from eventgraph.operators.reshape import stack, union_all
from eventgraph.operators.sequences import add_lag_lead, add_running_aggregates
from eventgraph.scratch import store

LAST_SECOND = 2**63 - 1


def as_interval(
    rows: DataFrame, time: str = "event_time", duration: str = "duration"
) -> DataFrame:
    """Convert a time and a duration to ``start_time`` and ``end_time``.

    ``end_time`` is null on 64-bit overflow, so a single malformed row cannot fail the job.
    """
    renamed = rows.withColumnRenamed(time, "start_time")
    return renamed.withColumn("end_time", try_add("start_time", duration))


def pair_start_end_events(
    rows: DataFrame, keys: Sequence[str], time: str, end_flag: str, **aggregates: Column
) -> DataFrame:
    """Pair each start event with the end event that immediately follows it.

    Rows with the same key, time and boolean ``end_flag`` column count as one event. Within a
    second, start events sort first. An unmatched event produces an interval whose other bound and
    ``duration`` are null. ``aggregates`` are computed over the rows of the interval's first event.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    events = rows.groupBy(*keys, time, end_flag).agg(count("*"), *agg_exprs)
    df = add_lag_lead(
        events, keys, [time, end_flag], [end_flag], [time, end_flag], key_source=rows
    )
    is_end = col(end_flag)
    already_paired = is_end & col(f"previous_{end_flag}").eqNullSafe(False)
    start = when(~is_end, col(time))
    end = when(is_end, col(time)).when(col(f"next_{end_flag}"), col(f"next_{time}"))
    return df.where(~already_paired).select(
        *keys,
        start.alias("start_time"),
        end.alias("end_time"),
        (end - start).alias("duration"),
        *aggregates,
    )


def merge_intervals(
    rows: DataFrame, keys: Sequence[str], max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` seconds apart, summing ``sum_cols``.

    A new group begins when an interval starts more than ``max_gap`` after the running maximum of
    all earlier end times. The cost therefore depends on the number of intervals, not their length.
    """
    aggs = [
        F.max("end_time").alias("end_time"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    per_second = rows.groupBy(*keys, "start_time").agg(*aggs)
    hot_keys = HotKeys.of(rows, keys)
    start = col("start_time")
    max_end = {"_reached": (F.max, least("end_time", lit(LAST_SECOND - max_gap)))}
    with_end = add_running_aggregates(
        per_second, keys, ["start_time"], max_end, False, hot_keys
    )
    is_new_group = coalesce(start > col("_reached") + max_gap, lit(True))
    group_start = {"_opened": (F.max, when(is_new_group, start))}
    df = add_running_aggregates(
        with_end, keys, ["start_time"], group_start, key_source=hot_keys
    )
    return df.groupBy(*keys, col("_opened").alias("start_time")).agg(*aggs)


def count_open_intervals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count open intervals per key with a sweep line, one row per ``second`` with a change.

    ``began`` counts intervals starting in that second, ``ended`` those that ended the second
    before, and ``open`` those covering it. An interval ending at the 64-bit maximum never closes.
    """
    one, zero = lit(1), lit(0)
    deltas = stack(
        rows,
        [
            {"second": col("start_time"), "began": one, "ended": zero},
            {"second": try_add("end_time", one), "began": zero, "ended": one},
        ],
        keep=keys,
    )
    per_second = (
        deltas.dropna(subset="second")
        .groupBy(*keys, "second")
        .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    )
    open_count = {"open": (F.sum, expr("began - ended"))}
    return add_running_aggregates(
        per_second, keys, ["second"], open_count, key_source=rows
    )


def overlap_totals(
    periods: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add to each period the totals of ``sum_cols`` over overlapping intervals with the same key.

    Running sums avoid a range join: each total is the sum over intervals started by the period's
    end, minus the sum over those that ended before its start. ``periods`` is read twice.
    """
    started = {f"_began_{name}": col(name) for name in sum_cols}
    ended = {f"_over_{name}": col(name) for name in sum_cols}
    delta_cols = [*started, *ended]
    start = col("start_time")
    end = col("end_time")
    is_probe = lit(True)
    endpoints = [{"_at": start, **started}, {"_at": try_add(end, lit(1)), **ended}]
    deltas = stack(intervals, endpoints, keep=keys).dropna(subset="_at")
    probes = stack(
        periods, [{"_at": time, "_asked": is_probe} for time in (start, end)], keep=keys
    )
    events = union_all([deltas, probes])
    per_second = events.groupBy(*keys, "_at").agg(
        F.max("_asked").alias("_asked"),
        *[F.sum(name).alias(name) for name in delta_cols],
    )
    running_sums = {name: (F.sum, col(name)) for name in delta_cols}
    totals = add_running_aggregates(
        per_second, keys, ["_at"], running_sums, key_source=events
    )
    probe_totals = store(totals.where("_asked").fillna(0, delta_cols))
    joined = periods
    for bound, columns in (("end_time", started), ("start_time", ended)):
        bound_totals = probe_totals.select(*keys, *columns, **{bound: "_at"})
        joined = lookup(joined, bound_totals, [*keys, bound], key_source=periods)
    return joined.select(
        *periods.columns, *[_overlap_difference(name) for name in sum_cols]
    )


def _overlap_difference(name: str) -> Column:
    return (col(f"_began_{name}") - col(f"_over_{name}")).alias(name)
