"""Jobs that summarise user, computer and process activity across the logs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from eventgraph.functions.amounts import narrowed, widened
from eventgraph.functions.times import HOUR, day_index, period_index
from eventgraph.model.security import MENTIONS, SECURITY
from eventgraph.operators.entities import extract_mentions
from eventgraph.operators.intervals import overlap_totals
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import union_with_source_label, stack, union_all
from eventgraph.operators.sequences import add_running_aggregates
from eventgraph.scratch import new_scratch_path, store
from eventgraph.session import run_concurrently
from eventgraph.sources.logs import (
    AUTH,
    DNS,
    FLOWS,
    PARTY_COLUMN_ALIASES,
    PROC,
    REDTEAM,
    LogSpec,
    read_log,
    read_logs,
    table_path,
)
from eventgraph.sources.outputs import register_output_tables

# For each log, maps a computer's role to the column that holds its name.
COMPUTER_ROLE_COLUMNS = {
    AUTH: {"auth_src": "src_computer", "auth_dst": "dst_computer"},
    PROC: {"proc": "computer"},
    FLOWS: {"flow_src": "src_computer", "flow_dst": "dst_computer"},
    DNS: {"dns_src": "src_computer", "dns_resolved": "resolved_computer"},
    REDTEAM: {"redteam_src": "src_computer", "redteam_dst": "dst_computer"},
}
USER_COLUMNS = {
    AUTH: ("src_user", "dst_user"),
    PROC: ("user_name",),
    REDTEAM: ("user_name",),
}
SAMPLE_BUCKETS = 1_000_000


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user with first and last seen times and activity counts.

    Log rows are unpivoted into (user, kind, value) facts. Pre-aggregating on these keys turns all
    three distinct counts into plain counts.
    """
    logs = read_logs(spark, folder, AUTH, PROC, REDTEAM)

    def build_fact(kind: str, user: str, value: str, **flags: str) -> dict[str, Column]:
        exprs = {"user_name": user, "kind": f"'{kind}'", "value": value, **flags}
        return {name: F.expr(expr) for name, expr in exprs.items()}

    facts_by_log = {
        AUTH: [
            build_fact(
                "computer",
                "src_user",
                "src_computer",
                asked="true",
                failed="outcome = 'Fail'",
            ),
            build_fact("computer", "dst_user", "dst_computer"),
            build_fact(
                "account", "if(src_user <> dst_user, src_user, NULL)", "dst_user"
            ),
        ],
        PROC: [
            build_fact("computer", "user_name", "computer"),
            build_fact("program", "user_name", "process_name"),
        ],
        REDTEAM: [build_fact("computer", "user_name", "src_computer", stolen="true")],
    }

    def count_distinct_values(kind: str) -> Column:
        return count_if((col("kind") == kind) & isnotnull("value"))

    return (
        union_all(
            stack(logs[log.name], facts, ["event_time"])
            for log, facts in facts_by_log.items()
        )
        .where("user_name IS NOT NULL")
        .groupBy("user_name", "kind", "value")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            *[count_if(flag).alias(flag) for flag in ("asked", "failed", "stolen")],
        )
        .groupBy("user_name")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_distinct_values("computer").alias("computers"),
            F.sum("asked").alias("auths"),
            F.sum("failed").alias("failures"),
            count_distinct_values("account").alias("other_accounts"),
            count_distinct_values("program").alias("processes"),
            (F.sum("stolen") > 0).alias("compromised"),
        )
    )


def computer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return one directed edge per pair of computers, with event counts from four logs.

    Duplicate rows are counted and self-loops are excluded. ``bytes`` is clamped to the bigint
    range.
    """
    logs_by_metric = {
        "auths": AUTH,
        "flows": FLOWS,
        "lookups": DNS,
        "compromises": REDTEAM,
    }
    events_by_metric = {
        name: read_log(spark, folder, log).withColumnsRenamed(PARTY_COLUMN_ALIASES)
        for name, log in logs_by_metric.items()
    }
    return (
        union_with_source_label(events_by_metric, "kind")
        .where("src_computer <> dst_computer")
        .transform(widened, "bytes")
        .groupBy("src_computer", "dst_computer")
        .agg(
            *[count_if(col("kind") == name).alias(name) for name in logs_by_metric],
            zeroifnull(F.sum("bytes")).alias("bytes"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .transform(narrowed, "bytes")
    )


def computer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all five logs into one numbered timeline per computer, ordered by time and role.

    Each ``step`` also includes the previous step's role and the seconds elapsed since that step.
    """
    mentions = union_all(
        stack(
            read_log(spark, folder, log),
            [
                {"computer": col(column), "role": lit(role)}
                for role, column in roles.items()
            ],
            ["event_time"],
        )
        for log, roles in COMPUTER_ROLE_COLUMNS.items()
    )
    order_by = ["event_time", "role"]
    steps = (
        mentions.dropna()
        .groupBy("computer", *order_by)
        .agg(count("*").alias("mentions"))
    )
    aggregates = {"earlier": (F.sum, lit(1)), "previous": (F.max, struct(*order_by))}
    timeline = add_running_aggregates(
        steps,
        ["computer"],
        order_by,
        aggregates,
        include_current=False,
        key_source=mentions,
    )
    return timeline.selectExpr(
        "computer",
        "coalesce(earlier, 0) + 1 AS step",
        "event_time",
        "role",
        "mentions",
        "previous.role AS previous_role",
        "event_time - previous.event_time AS gap_seconds",
    )


def process_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prevalence and first occurrence of each process, to help identify rare ones.

    Only start events with no null fields are counted. Ties for first occurrence are broken by
    computer, then user, ascending. ``computer_share`` is relative to all computers with a start.
    """
    starts = read_log(spark, folder, PROC).dropna().where("event_type = 'Start'")
    total_computers = starts.agg(count_distinct("computer")).scalar()
    return (
        starts.groupBy("process_name", "computer", "user_name")
        .agg(count("*").alias("starts"), F.min("event_time").alias("time"))
        .groupBy("process_name")
        .agg(
            F.sum("starts").alias("starts"),
            count_distinct("computer").alias("computers"),
            count_distinct("user_name").alias("users"),
            F.min(struct("time", "computer", "user_name")).alias("first"),
        )
        .withColumns(
            {
                "first_time": col("first.time"),
                "first_computer": col("first.computer"),
                "first_user": col("first.user_name"),
                "computer_share": col("computers") / total_computers,
            }
        )
        .drop("first")
    )


def daily_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new and cumulative nodes per entity type and day."""
    mentions = extract_mentions(read_logs(spark, folder), MENTIONS, keep=[day_index()])
    daily_mentions = store(mentions.where("day IS NOT NULL").distinct()).frame
    activity_by_type = {}
    for entity in SECURITY.entities:
        entity_mentions = daily_mentions.dropna(subset=entity.keys)
        active_days = (
            entity_mentions.select(*entity.keys, "day")
            .distinct()
            .selectExpr("day", "false AS is_new")
        )
        first_seen = entity_mentions.groupBy(*entity.keys).agg(
            F.min("day").alias("day")
        )
        activity_by_type[entity.name] = active_days.union(
            first_seen.selectExpr("day", "true AS is_new")
        )
    cumulative_window = Window.partitionBy("node_type").orderBy("day")
    return (
        union_with_source_label(activity_by_type, "node_type")
        .groupBy("node_type", "day")
        .agg(
            count_if(~col("is_new")).alias("active_nodes"),
            count_if("is_new").alias("new_nodes"),
        )
        .withColumn("known_nodes", F.sum("new_nodes").over(cumulative_window))
    )


def compromise_context(
    spark: SparkSession, folder: str, seconds: int = HOUR
) -> DataFrame:
    """Summarise the target's activity after each known compromise, over one hour by default.

    Events outside the time buckets that overlap their computer's compromise windows are filtered
    out before the shuffle. ``bytes_out`` is clamped to the bigint range.
    """
    logs = read_logs(spark, folder)
    time = col("event_time")
    bucket_seconds = seconds + 1
    compromises = logs[REDTEAM.name].dropna().distinct()
    intervals = compromises.withColumns(
        {"target": col("dst_computer"), "start_time": time, "end_time": time + seconds}
    )
    buckets = explode(
        array(
            period_index("start_time", bucket_seconds),
            period_index("end_time", bucket_seconds),
        )
    )
    target_buckets = store(intervals.select("target", buckets.alias("cell")).distinct())

    def select_events(
        log: LogSpec, computer_column: str, condition: str, *metric_exprs: str
    ) -> DataFrame:
        interval_exprs = ("event_time AS start_time", "event_time AS end_time")
        filtered_df = logs[log.name].where(condition)
        return filtered_df.selectExpr(
            f"{computer_column} AS target", *interval_exprs, *metric_exprs
        )

    events = union_all(
        [
            select_events(
                AUTH, "src_computer", "src_computer <> dst_computer", "1 AS auths_out"
            ),
            select_events(
                PROC, "computer", "event_type = 'Start'", "1 AS process_starts"
            ),
            select_events(DNS, "src_computer", "true", "1 AS lookups"),
            select_events(
                FLOWS, "src_computer", "true", "1 AS flows_out", "bytes AS bytes_out"
            ),
        ]
    ).withColumn("cell", period_index("start_time", bucket_seconds))
    metric_columns = [
        "auths_out",
        "process_starts",
        "lookups",
        "flows_out",
        "bytes_out",
    ]
    candidates = widened(
        lookup(events, target_buckets, ["target", "cell"], "semi"), "bytes_out"
    )
    totals = overlap_totals(intervals, candidates, ["target"], metric_columns)
    return narrowed(totals, "bytes_out").select(*compromises.columns, *metric_columns)


def is_sampled(user: Column | str, fraction: float, seed: int) -> Column:
    """Check whether a user is in the sample, using a deterministic hash of the name and seed."""
    bucket = pmod(xxhash64(lit(seed), user), lit(SAMPLE_BUCKETS))
    return isnotnull(user) & (bucket < fraction * SAMPLE_BUCKETS)


def sample_user_subgraph(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all events for a deterministic sample of users, and return row counts per user.

    The three logs under ``output`` keep their names and schemas, so other jobs can run on them.
    A previous sample is overwritten, but logs from any other source never are.
    """
    output = output or new_scratch_path(spark, "sample")
    register_output_tables(spark, output, "sample", [log.table for log in USER_COLUMNS])

    def write_sample(log: LogSpec) -> tuple[str, DataFrame]:
        columns = USER_COLUMNS[log]
        has_sampled_user = reduce(
            or_, (is_sampled(column, share, seed) for column in columns)
        )
        sample = read_log(spark, folder, log).where(has_sampled_user)
        sample.write.parquet(table_path(output, log.table), mode="overwrite")
        user_name = explode(array_distinct(array(*columns))).alias("user_name")
        return f"{log.name}_rows", read_log(spark, output, log).select(user_name)

    samples = dict(run_concurrently(spark, write_sample, USER_COLUMNS))
    return (
        union_with_source_label(samples, "kind")
        .where(is_sampled("user_name", share, seed))
        .groupBy("user_name")
        .agg(*[count_if(col("kind") == name).alias(name) for name in samples])
    )
