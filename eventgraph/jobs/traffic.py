"""Network flow jobs: traffic totals, conversations, concurrency, scan and beaconing detection.

Byte and packet totals that overflow 64 bits are clamped to the bigint range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from eventgraph.functions.amounts import narrowed, widened
from eventgraph.functions.times import day_index, period_start
from eventgraph.model.security import process_runs
from eventgraph.operators.intervals import (
    LAST_SECOND,
    as_interval,
    merge_intervals,
    count_open_intervals,
    overlap_totals,
)
from eventgraph.operators.sequences import add_lag_lead
from eventgraph.scratch import store
from eventgraph.sources.logs import FLOWS, PROC, read_log


def _read_flow_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flows that have a valid interval, with ``flows`` set to 1 for aggregation.

    End times that would overflow 64 bits are clamped to ``LAST_SECOND``.
    """
    valid_flows = read_log(spark, folder, FLOWS).where(
        "event_time IS NOT NULL AND duration >= 0"
    )
    end_time = coalesce("end_time", lit(LAST_SECOND))
    return as_interval(valid_flows).withColumns({"end_time": end_time, "flows": lit(1)})


def flow_process_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each completed process run, sum the flows and bytes its computer sent during the run.

    A flow counts in full toward every run it overlaps, interval bounds included.
    """
    runs = process_runs(read_log(spark, folder, PROC))
    completed_runs = store(runs.where("duration IS NOT NULL").drop("duration")).frame
    outbound_flows = _read_flow_intervals(spark, folder).withColumnRenamed(
        "src_computer", "computer"
    )
    valid_flows = widened(outbound_flows.dropna(subset="computer"), "bytes")
    return narrowed(
        overlap_totals(completed_runs, valid_flows, ["computer"], ["flows", "bytes"]),
        "bytes",
    )


def flow_conversations(
    spark: SparkSession, folder: str, max_gap: int = 60
) -> DataFrame:
    """Sessionize flows into bidirectional conversations per computer pair and protocol.

    A conversation ends after more than ``max_gap`` seconds without an open flow. ``computer_a`` is
    the name that sorts first.
    """
    valid_filter = "protocol IS NOT NULL AND src_computer <> dst_computer"
    flows = _read_flow_intervals(spark, folder).where(valid_filter)
    undirected_flows = flows.selectExpr(
        "least(src_computer, dst_computer) AS computer_a",
        "greatest(src_computer, dst_computer) AS computer_b",
        "protocol",
        "start_time",
        "end_time",
        "flows",
        "if(src_computer < dst_computer, coalesce(bytes, 0), 0) AS bytes_a_to_b",
        "if(src_computer > dst_computer, coalesce(bytes, 0), 0) AS bytes_b_to_a",
    )
    keys = ["computer_a", "computer_b", "protocol"]
    byte_cols = ["bytes_a_to_b", "bytes_b_to_a"]
    conversations = merge_intervals(
        widened(undirected_flows, *byte_cols), keys, max_gap, ["flows", *byte_cols]
    )
    return narrowed(conversations, *byte_cols)


def peak_concurrent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent inbound flows and the total busy time per computer.

    Busy time is the sum of the busy-to-idle timestamps minus the sum of the idle-to-busy
    timestamps, capped at the maximum bigint value.
    """
    inbound_flows = _read_flow_intervals(spark, folder).withColumnRenamed(
        "dst_computer", "computer"
    )
    transition_sign = expr("int(open = 0) - int(open = began - ended)")
    offset_from_end = col("second").cast("decimal(20, 0)") - LAST_SECOND - 1
    busy_seconds = least(
        F.sum(transition_sign * offset_from_end), lit(LAST_SECOND)
    ).cast("bigint")
    return (
        count_open_intervals(inbound_flows.dropna(subset="computer"), ["computer"])
        .groupBy("computer")
        .agg(
            F.sum("began").alias("flows"),
            F.max("open").alias("peak"),
            min_by("second", struct(-col("open"), "second")).alias("peak_time"),
            busy_seconds.alias("busy_seconds"),
        )
    )


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up traffic by day, protocol and destination port, with subtotals at each ``level``.

    A null protocol or port forms its own group; ``level`` distinguishes it from a subtotal row.
    """
    metric_cols = ("flows", "packets", "bytes")
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in metric_cols]
    levels = lit(["port", "protocol", "day", "all"])
    return (
        read_log(spark, folder, FLOWS)
        .where("event_time IS NOT NULL")
        .withColumn("flows", lit(1))
        .transform(widened, "packets", "bytes")
        .groupBy(day_index(), "protocol", "dst_port", "src_computer")
        .agg(*sum_exprs)
        .rollup("day", "protocol", "dst_port")
        .agg(
            levels[bit_count(grouping_id())].alias("level"),
            *sum_exprs,
            count_distinct("src_computer").alias("senders"),
        )
        .where("flows > 0")
        .select("level", "day", "protocol", "dst_port", *metric_cols, "senders")
        .transform(narrowed, "packets", "bytes")
    )


def top_talkers(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Return each day's top computer pairs by bytes, with their share of the daily total.

    Spark applies the limit on ``place`` within each partition before shuffling by day.
    """
    pair_cols = ["src_computer", "dst_computer"]
    valid_flows = (
        read_log(spark, folder, FLOWS).select(day_index(), *pair_cols, "bytes").dropna()
    )
    flows = widened(valid_flows, "bytes")
    daily_totals = flows.groupBy("day").agg(F.sum("bytes").alias("day_bytes"))
    rank_window = Window.partitionBy("day").orderBy(desc("bytes"), *pair_cols)
    return (
        flows.groupBy("day", *pair_cols)
        .agg(F.sum("bytes").alias("bytes"), count("*").alias("flows"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(daily_totals, "day")
        .withColumn("day_share", expr("try_divide(double(bytes), double(day_bytes))"))
        .select("day", "place", *pair_cols, "bytes", "flows", "day_share")
        .transform(narrowed, "bytes")
    )


def scan_sources(
    spark: SparkSession,
    folder: str,
    window_seconds: int = 300,
    max_packets: int = 2,
    min_endpoints: int = 10,
) -> DataFrame:
    """Detect computers that probe many hosts and ports with small flows in a short period.

    Uses tumbling windows of ``window_seconds``. An endpoint is a distinct (destination, port) pair.
    """
    window_start = period_start("event_time", window_seconds).alias("window_start")
    return (
        read_log(spark, folder, FLOWS)
        .where(col("packets") <= max_packets)
        .dropna(subset=["event_time", "src_computer", "dst_computer", "dst_port"])
        .groupBy("src_computer", window_start, "dst_computer", "dst_port")
        .count()
        .groupBy("src_computer", "window_start")
        .agg(
            count("*").alias("endpoints"),
            count_distinct("dst_computer").alias("hosts"),
            count_distinct("dst_port").alias("ports"),
            F.sum("count").alias("probes"),
        )
        .where(col("endpoints") >= min_endpoints)
    )


def beaconing_pairs(spark: SparkSession, folder: str, min_gaps: int = 10) -> DataFrame:
    """Detect connections where at least 80% of inter-arrival gaps are within 10% of the median.

    The exact median is computed from a histogram of gaps. A connection's gaps sum to its observed
    time span, so four weeks of data yield at most about 2,200 distinct gap values.
    """
    keys = ["src_computer", "dst_computer", "dst_port"]
    flow_times = read_log(spark, folder, FLOWS).select(*keys, "event_time").dropna()
    histogram = (
        add_lag_lead(
            flow_times.distinct(),
            keys,
            ["event_time"],
            ["event_time"],
            key_source=flow_times,
        )
        .where("previous_event_time IS NOT NULL")
        .groupBy(*keys, expr("event_time - previous_event_time AS gap"))
        .agg(
            count("*").alias("gaps"),
            F.min("previous_event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    connection_window = Window.partitionBy(*keys)
    reaches_median = F.sum("gaps").over(connection_window.orderBy("gap")) * 2 >= F.sum(
        "gaps"
    ).over(connection_window)
    return (
        histogram.withColumn("upper_gap", when(reaches_median, col("gap")))
        .withColumn("median_gap", F.min("upper_gap").over(connection_window))
        .groupBy(*keys)
        .agg(
            F.sum("gaps").alias("gaps"),
            expr(
                "sum(if(10 * abs(gap - median_gap) <= median_gap, gaps, 0)) AS regular_gaps"
            ),
            F.min("median_gap").alias("median_gap"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .where((col("gaps") >= min_gaps) & expr("5 * regular_gaps >= 4 * gaps"))
    )
