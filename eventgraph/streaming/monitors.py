"""Streaming monitors for auth failures, sessions, running processes, DNS lookups and alerts.

Log events can be arbitrarily late, so no watermark is applied by default: late rows update the
stored result, which is independent of arrival order and batch boundaries. For jobs whose state
grows over time, deployments with a known bound can pass it as ``lateness``, in seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    spark_partition_id,
)

from eventgraph.functions.times import DAY, period_index, period_start
from eventgraph.model.security import remote_logons, filter_start_end_events
from eventgraph.operators.intervals import merge_intervals
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import union_all
from eventgraph.operators.sequences import as_of_join
from eventgraph.scratch import store, tidy
from eventgraph.session import get_shuffle_partitions
from eventgraph.streaming.runner import (
    EXPIRY_COLUMN,
    StreamJob,
    with_expiry_watermark,
    build_upsert_job,
)
from eventgraph.streaming.tables import DELETED, LiveTable


def monitor_auth_failures(
    auth: DataFrame,
    folder: str,
    lateness: int | None = None,
    slide_seconds: int = 300,
    slides_per_window: int = 2,
    min_failures: int = 5,
) -> StreamJob:
    """Track target computers with at least ``min_failures`` auth failures in a sliding window.

    Failing users are deduplicated in separate state to avoid storing a set of users per window.
    """
    keys = ["dst_computer", "window_start"]
    latest_start = period_start("event_time", slide_seconds)
    window_starts = explode(
        array(*[latest_start - i * slide_seconds for i in range(slides_per_window)])
    )
    windowed = (
        auth.dropna(subset=["event_time", "dst_computer"])
        .withColumn("window_start", window_starts)
        .selectExpr(*keys, "src_user", "outcome <=> 'Fail' AS failed")
    )
    attempts = with_expiry_watermark(
        windowed, col("window_start"), lateness, slack=slide_seconds * slides_per_window
    )
    failing_users = _deduplicate_stream(
        attempts.where("failed AND src_user IS NOT NULL").drop("failed")
    )
    counts = (
        union_all([attempts.drop("src_user"), failing_users])
        .groupBy(*keys, EXPIRY_COLUMN)
        .agg(
            count("failed").alias("attempts"),
            count_if("failed").alias("failures"),
            count("src_user").alias("failing_users"),
        )
    )
    return build_upsert_job(counts.where(col("failures") >= min_failures), keys, folder)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Return the distinct rows of a stream.

    Streaming deduplication has no map-side combine, so rows are first deduplicated within salted
    buckets to limit skew, then deduplicated globally.
    """
    num_buckets = get_shuffle_partitions(stream.sparkSession)
    salted_distinct = stream.withColumn(
        "_lane", spark_partition_id() % num_buckets
    ).distinct()
    return salted_distinct.drop("_lane").distinct()


def track_running_processes(proc: DataFrame, folder: str) -> StreamJob:
    """Track processes whose latest start event on a computer is later than every end event."""
    keys = ["user_name", "computer", "process_name"]
    latest_times = (
        filter_start_end_events(proc)
        .groupBy(*keys)
        .agg(
            expr("max(if(event_type = 'Start', event_time, NULL)) AS start_time"),
            expr("max(if(event_type = 'End', event_time, NULL)) AS previous_end_time"),
        )
    )
    has_ended = expr("coalesce(start_time <= previous_end_time, start_time IS NULL)")
    return build_upsert_job(latest_times.withColumn(DELETED, has_ended), keys, folder)


def track_user_sessions(
    auth: DataFrame, proc: DataFrame, folder: str, max_gap: int = 1800
) -> StreamJob:
    """Sessionize each user's activity, splitting on gaps longer than ``max_gap`` seconds.

    Each batch is merged with the stored sessions it could affect, so a late row may join two.
    Spark's session windows would need a watermark and send all of a user's rows through one task.
    """
    keys = ["user_name", "start_time"]
    sum_columns = ["auth_rows", "proc_rows"]
    interval_exprs = ("event_time AS start_time", "event_time AS end_time")
    activity = union_all(
        [
            auth.selectExpr(
                "src_user AS user_name",
                *interval_exprs,
                "1L AS auth_rows",
                "0L AS proc_rows",
            ),
            proc.selectExpr(
                "user_name", *interval_exprs, "0L AS auth_rows", "1L AS proc_rows"
            ),
        ]
    ).dropna()
    spark = auth.sparkSession
    table = LiveTable(spark, f"{folder}/table", activity.schema, keys, order="end_time")

    @tidy
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        user_cutoffs = store(
            batch.groupBy("user_name").agg(
                (F.min("start_time") - max_gap).alias("since")
            ),
            since=F.min("since"),
        )

        def filter_affected(sessions: DataFrame) -> DataFrame:
            candidates = sessions.where(
                col("end_time") >= lit(user_cutoffs.metrics["since"])
            )
            return lookup(candidates, user_cutoffs, ["user_name"]).where(
                "end_time >= since"
            )

        affected = table.read(filter_affected)
        merged = merge_intervals(
            batch.unionByName(affected), ["user_name"], max_gap, sum_columns
        )
        versions = [
            merged.withColumn(DELETED, lit(False)),
            affected.withColumn(DELETED, lit(True)),
        ]
        # Sessions only grow. If no merged session shares a stored session's start, it was merged
        # into another and is deleted.
        changes = (
            union_all(versions)
            .groupBy(*keys)
            .agg(
                *[F.max(name).alias(name) for name in ("end_time", *sum_columns)],
                F.min(DELETED).alias(DELETED),
            )
        )
        table.upsert(changes, batch_id)

    return StreamJob(activity, folder, process_batch, table.read)


def match_dns_lookups(
    flows: DataFrame,
    dns: DataFrame,
    folder: str,
    lateness: int | None = None,
    max_age: int = 300,
) -> StreamJob:
    """Match each connection to DNS lookups up to ``max_age`` seconds earlier, or null if none.

    Both streams feed one aggregation per computer pair and time bucket, which holds the distinct
    timestamps of each: at most three times ``max_age`` values. Unlike a stream-stream join, this
    combines duplicates before the shuffle and needs no watermark to emit an unmatched connection.
    The unmatched row is retracted if a matching lookup arrives later.
    """
    join_keys = ["src_computer", "dst_computer"]
    bucket_seconds = max_age + 1
    lookup_time = col("lookup_time")
    connections = flows.selectExpr(*join_keys, "event_time AS flow_time").dropna()
    dns_renames = {"resolved_computer": "dst_computer", "event_time": "lookup_time"}
    lookup_buckets = explode(
        sequence(
            period_index(lookup_time, bucket_seconds),
            period_index(lookup_time + max_age, bucket_seconds),
        )
    )
    bucketed_logs = [
        connections.withColumn("cell", period_index("flow_time", bucket_seconds)),
        dns.withColumnsRenamed(dns_renames).dropna().withColumn("cell", lookup_buckets),
    ]
    # Watermark each log separately so that the faster stream cannot expire the slower one's state.
    buckets = (
        union_all(
            with_expiry_watermark(
                log, col("cell") * bucket_seconds, lateness, 2 * bucket_seconds
            )
            for log in bucketed_logs
        )
        .groupBy(*join_keys, "cell", EXPIRY_COLUMN)
        .agg(
            collect_set("flow_time").alias("flows"),
            collect_set(lookup_time).alias("lookups"),
        )
    )
    recent_lookups = F.filter(
        "lookups", lambda time: (col("flow_time") - time).between(0, max_age)
    )
    keys = [*join_keys, "flow_time", "lookup_time"]
    changes = (
        buckets.withColumn("flow_time", explode("flows"))
        .withColumn("lookups", recent_lookups)
        .withColumn(
            "lookup_time", explode(array_append("lookups", lit(None).cast("bigint")))
        )
        .select(*keys, (lookup_time.isNull() & (size("lookups") > 0)).alias(DELETED))
    )
    return build_upsert_job(changes, keys, folder)


def emit_compromise_alerts(
    auth: DataFrame, redteam: DataFrame, folder: str, max_age: int = DAY
) -> StreamJob:
    """Append one alert for each remote logon from a recently compromised computer.

    Alerts are deduplicated against the stored table, so the stream keeps no per-logon state.
    """
    keys = ["event_time", "src_user", "src_computer", "dst_computer"]
    join_keys = ["src_computer"]
    logons = remote_logons(auth).select(*keys).dropna()
    compromises = store(
        redteam.dropna().selectExpr(
            "dst_computer AS src_computer",
            "event_time AS compromise_time",
            "user_name AS compromise_user",
        )
    )
    compromised_computers = compromises.summed("src_computer", compromises=count("*"))
    schema = logons.selectExpr(
        "*", "0L AS compromise_time", "'' AS compromise_user"
    ).schema
    table = LiveTable(auth.sparkSession, f"{folder}/alerts", schema, order="event_time")

    @tidy
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        candidates = lookup(batch, compromised_computers, join_keys, "semi").distinct()
        materialized = store(candidates, since=F.min("event_time"))
        alerts = as_of_join(
            materialized.frame,
            compromises.frame,
            join_keys,
            "event_time",
            "compromise_time",
            max_age,
        )
        existing_alerts = table.read().where(
            col("event_time") >= lit(materialized.metrics["since"])
        )
        table.upsert(alerts.dropna().join(existing_alerts, keys, "anti"), batch_id)

    return StreamJob(logons, folder, process_batch, table.read)
