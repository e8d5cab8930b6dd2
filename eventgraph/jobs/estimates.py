"""Jobs that compute approximate results from small, mergeable sketches to avoid shuffling logs."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from eventgraph.functions.times import day_index
from eventgraph.model.security import MENTIONS, SECURITY
from eventgraph.operators.entities import extract_mentions
from eventgraph.operators.reshape import union_with_source_label, stack, union_all
from eventgraph.operators.sketches import fingerprint, aggregate_sketches
from eventgraph.scratch import new_scratch_path
from eventgraph.sources.logs import AUTH, DNS, FLOWS, PROC, read_log, read_logs

# HyperLogLog precisions, giving standard errors of about 0.8% and 0.3% respectively.
DAILY_PRECISION = 14
ROW_PRECISION = 17
# KLL sketch size, giving a rank error of about 0.07% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
# Top-k sketch capacity, keeping the count error below 0.1% of the total count.
TRACKED_NAMES = 4096
NAME_COLUMNS = {
    AUTH: ("src_user", "dst_user", "src_computer", "dst_computer"),
    PROC: ("process_name",),
    DNS: ("resolved_computer",),
}


def write_daily_summaries(auth_df: DataFrame, output: str) -> None:
    """Write one HLL sketch per day and entity type, for distinct counts over any range of days."""
    mentions = extract_mentions(
        {AUTH.name: auth_df}, MENTIONS, keep=[day_index()]
    ).where("day IS NOT NULL")
    sketch_aggs = {}
    for entity in SECURITY.entities:
        has_all_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in entity.keys))
        key_hash = when(has_all_keys, xxhash64(*entity.keys))
        sketch_aggs[entity.name] = hll_sketch_agg(key_hash, DAILY_PRECISION)
    daily_sketches = aggregate_sketches(mentions, ["day"], sketch_aggs, hll_union_agg)
    summaries = daily_sketches.unpivot("day", list(sketch_aggs), "node_type", "sketch")
    non_empty_summaries = summaries.where(hll_sketch_estimate("sketch") > 0)
    non_empty_summaries.write.parquet(f"{output}/daily_entities", mode="overwrite")


def read_daily_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the sketches written by :func:`write_daily_summaries`."""
    schema = "day bigint, node_type string, sketch binary"
    return spark.read.schema(schema).parquet(f"{output}/daily_entities")


def estimate_distinct_entities(
    summaries: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Estimate the distinct count per entity type over an inclusive range of days."""
    grouped = summaries.where(col("day").between(first_day, last_day)).groupBy(
        "node_type"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))


def approx_daily_entities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users, computers and pairs in the auth log per day and trailing week.

    The daily sketches are written under ``output``; see :func:`estimate_distinct_entities` for
    other ranges.
    """
    output = output or new_scratch_path(spark, "summaries")
    write_daily_summaries(read_log(spark, folder, AUTH), output)
    return (
        read_daily_summaries(spark, output)
        .withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy("node_type", expr("day + age AS day"))
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_estimate"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_estimate"),
        )
        .where("day_estimate IS NOT NULL")
        .withColumn("week_estimate", greatest("week_estimate", "day_estimate"))
    )


def approx_duplicate_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each log's duplicate rate, to help decide whether deduplication is worthwhile."""
    sketches_by_log = {}
    for name, log_df in read_logs(spark, folder).items():
        hashes = log_df.select(fingerprint(log_df.columns).alias("hash"))
        sketch_aggs = {"sketch": hll_sketch_agg("hash", ROW_PRECISION)}
        sketches_by_log[name] = aggregate_sketches(
            hashes, [], sketch_aggs, hll_union_agg
        )
    return (
        union_with_source_label(sketches_by_log, "log_name")
        .withColumn(
            "distinct_estimate", least(hll_sketch_estimate("sketch"), "row_count")
        )
        .withColumn("surplus_share", 1 - try_divide("distinct_estimate", "row_count"))
        .drop("sketch")
    )


def approx_flow_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of flow bytes, packets and duration per protocol."""
    flows = read_log(spark, folder, FLOWS)
    measures = ["bytes", "packets", "duration"]
    values = flows.unpivot("protocol", measures, "measure", "value").dropna()
    sketches = aggregate_sketches(
        values,
        ["protocol", "measure"],
        {"sketch": kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE)},
        lambda column: kll_merge_agg_bigint(column, QUANTILE_SKETCH_SIZE),
    )
    quantiles = [
        {
            "percent": lit(percentile),
            "value_count": col("row_count"),
            "estimate": kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)),
        }
        for percentile in percents
    ]
    return stack(sketches, quantiles, keep=["protocol", "measure"])


def heavy_hitters(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent names in each log: hot keys that will skew the graph and its loads.

    The cutoff is 75% of ``min_share``, so that estimation error does not exclude names whose true
    share of a column is at least ``min_share``.
    """
    share_threshold = 0.75 * min_share
    top_k = ceil(2 / share_threshold)
    max_items_tracked = max(TRACKED_NAMES, 16 * top_k)
    name_dfs = []
    for log, columns in NAME_COLUMNS.items():
        names = read_log(spark, folder, log).unpivot(
            [], list(columns), "column_name", "name"
        )
        name_dfs.append(names.dropna())
    sketches = aggregate_sketches(
        union_all(name_dfs),
        ["column_name"],
        {"sketch": expr(f"approx_top_k_accumulate(name, {max_items_tracked})")},
        lambda column: expr(f"approx_top_k_combine({column}, {max_items_tracked})"),
    )
    return (
        sketches.selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .selectExpr(
            "column_name", "item AS name", "count AS estimate", "row_count AS total"
        )
        .where(col("estimate") >= col("total") * share_threshold)
    )
