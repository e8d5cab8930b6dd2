"""Jobs that detect sessions, password guessing and lateral movement in the authentication log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    zeroifnull,
)

from eventgraph.functions.times import DAY, HOUR, day_index
from eventgraph.model.security import remote_logons, successful_logons
from eventgraph.operators.intervals import pair_start_end_events
from eventgraph.operators.joins import lookup
from eventgraph.operators.reshape import stack
from eventgraph.operators.sequences import (
    as_of_join,
    add_lag_lead,
    add_running_aggregates,
    add_rolling_aggregates,
)
from eventgraph.scratch import store
from eventgraph.sources.logs import AUTH, PROC, REDTEAM, read_log

ROUTE_KEYS = ("src_user", "src_computer", "dst_computer")


def flag_compromises(auth_df: DataFrame, redteam_df: DataFrame) -> DataFrame:
    """Add ``is_compromise``: whether a known compromise has the same time, user and computers."""
    join_keys = ["event_time", *ROUTE_KEYS]
    compromises_df = (
        redteam_df.withColumnRenamed("user_name", "src_user").dropna().distinct()
    )
    compromise_flags = store(compromises_df.withColumn("is_compromise", lit(True)))
    return lookup(auth_df, compromise_flags, join_keys, "left").fillna(
        {"is_compromise": False}
    )


def label_auth_events(spark: SparkSession, folder: str) -> DataFrame:
    """Label authentications that are known compromises and those that are first on their route.

    The labels are the ground truth for detection. A route is a user, source computer and
    destination computer; all rows with the route's earliest timestamp are marked ``is_first``.
    """
    keys = ["event_time", *ROUTE_KEYS]
    auth_df = read_log(spark, folder, AUTH).select(*keys, "outcome").dropna(subset=keys)
    first_seen = store(
        auth_df.groupBy(*ROUTE_KEYS).agg(F.min("event_time").alias("first_time"))
    )
    flagged_df = flag_compromises(auth_df, read_log(spark, folder, REDTEAM))
    return lookup(flagged_df, first_seen, ROUTE_KEYS, key_source=auth_df).selectExpr(
        *auth_df.columns, "is_compromise", "event_time = first_time AS is_first"
    )


def logon_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build user sessions by pairing each logon with the logoff that immediately follows it.

    Successful events are paired per user, computer and logon type. A logon that is followed by
    another logon, or is the last event, has a null ``end_time``.
    """
    keys = ["user_name", "computer", "logon_type"]
    events_df = (
        read_log(spark, folder, AUTH)
        .where("outcome = 'Success' AND auth_orientation IN ('LogOn', 'LogOff')")
        .withColumnsRenamed({"dst_user": "user_name", "dst_computer": "computer"})
        .dropna(subset=["event_time", *keys])
        .withColumn("leaves", col("auth_orientation") == "LogOff")
    )
    sessions_df = pair_start_end_events(
        events_df, keys, "event_time", "leaves", from_computer=F.min("src_computer")
    )
    return sessions_df.where("start_time IS NOT NULL")


def failures_before_success(
    spark: SparkSession, folder: str, seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Detect password guessing: successful logons after a burst of failures on the same route.

    Failures are rare, so routes with too few total failures are filtered out before the shuffle.
    """
    is_failure = col("outcome") == "Fail"
    attempts_df = (
        read_log(spark, folder, AUTH)
        .where("auth_orientation = 'LogOn' AND outcome IN ('Success', 'Fail')")
        .dropna(subset=["event_time", *ROUTE_KEYS])
    )
    candidate_routes_df = (
        attempts_df.where(is_failure)
        .groupBy(*ROUTE_KEYS)
        .count()
        .where(col("count") >= min_failures)
    )
    per_second_df = (
        lookup(attempts_df, store(candidate_routes_df), ROUTE_KEYS, "semi")
        .groupBy(*ROUTE_KEYS, "event_time")
        .agg(
            count_if(is_failure).alias("failed"),
            bool_or(~is_failure).alias("succeeded"),
        )
    )
    rolling_df = add_rolling_aggregates(
        per_second_df,
        ROUTE_KEYS,
        "event_time",
        seconds,
        failures=F.sum("failed"),
        first_failure_time=expr("min(if(failed > 0, event_time, NULL))"),
    )
    is_brute_force = col("succeeded") & (col("failures") >= min_failures)
    return rolling_df.where(is_brute_force).drop("failed", "succeeded")


def password_spray_sources(
    spark: SparkSession, folder: str, seconds: int = HOUR, min_accounts: int = 5
) -> DataFrame:
    """Return the times when logons from one computer failed for many accounts within ``seconds``.

    To avoid collecting a set of accounts per window, the distinct count is a running sum of deltas:
    +1 at each failure, and -1 when the account fails again or the failure leaves the window.
    """
    keys = ["src_computer", "src_user"]
    event_time = col("event_time")
    failures_df = (
        read_log(spark, folder, AUTH)
        .where("auth_orientation = 'LogOn' AND outcome = 'Fail'")
        .dropna(subset=["event_time", *keys])
    )
    counts_df = failures_df.groupBy(*keys, "event_time").count()
    deltas_df = stack(
        add_lag_lead(
            counts_df,
            keys,
            ["event_time"],
            following=["event_time"],
            key_source=failures_df,
        ),
        [
            {
                "at": event_time,
                "accounts": lit(1),
                "failures": col("count"),
                "failed": lit(True),
            },
            {"at": least("next_event_time", event_time + seconds), "accounts": lit(-1)},
            {"at": event_time + seconds, "failures": -col("count")},
        ],
        keep=["src_computer"],
    )
    per_second_df = deltas_df.groupBy(
        "src_computer", col("at").alias("event_time")
    ).agg(
        F.sum("accounts").alias("accounts"),
        F.sum("failures").alias("failures"),
        F.max("failed").alias("failed"),
    )
    aggregates = {name: (F.sum, col(name)) for name in ("accounts", "failures")}
    rolling_df = add_running_aggregates(
        per_second_df,
        ["src_computer"],
        ["event_time"],
        aggregates,
        key_source=failures_df,
    )
    return rolling_df.where(col("failed") & (col("accounts") >= min_accounts)).drop(
        "failed"
    )


def lateral_movement_hops(
    spark: SparkSession, folder: str, seconds: int = HOUR
) -> DataFrame:
    """Find accounts that log on to a computer and shortly afterwards log on from it to a third.

    Each outbound logon is as-of joined to the account's latest inbound logon from 1 to ``seconds``
    seconds earlier. Logons back to the inbound logon's source computer are excluded.
    """
    logons_df = remote_logons(read_log(spark, folder, AUTH)).dropna(
        subset=AUTH.required
    )
    outbound_df = logons_df.selectExpr(
        "src_user AS user_name",
        "src_computer AS via_computer",
        "dst_computer AS to_computer",
        "event_time AS out_time",
    )
    inbound_df = logons_df.selectExpr(
        "dst_user AS user_name",
        "dst_computer AS via_computer",
        "src_computer AS from_computer",
        "event_time AS in_time",
    )
    join_keys = ["user_name", "via_computer"]
    return (
        as_of_join(
            outbound_df,
            inbound_df,
            join_keys,
            "out_time",
            "in_time",
            max_age=seconds,
            min_age=1,
        )
        .where("from_computer <> to_computer")
        .select(
            "user_name",
            "from_computer",
            "via_computer",
            "to_computer",
            "in_time",
            "out_time",
        )
        .distinct()
    )


def process_logon_attribution(
    spark: SparkSession, folder: str, seconds: int = DAY
) -> DataFrame:
    """Join each process start to its user's most recent successful logon on that computer.

    The logon may be up to ``seconds`` old; if none matches, the logon columns are null. Timestamp
    ties are broken by the smallest source computer, then the smallest logon type (nulls last).
    """
    join_keys = ["user_name", "computer"]
    starts_df = (
        read_log(spark, folder, PROC)
        .where("event_type = 'Start'")
        .dropna(subset=PROC.required)
        .drop("event_type")
    )
    logons_df = (
        successful_logons(read_log(spark, folder, AUTH))
        .dropna(subset=["event_time", "dst_user", "src_computer", "dst_computer"])
        .selectExpr(
            "dst_user AS user_name",
            "dst_computer AS computer",
            "event_time AS logon_time",
            "src_computer AS from_computer",
            "logon_type IS NULL AS type_unknown",
            "logon_type",
        )
    )
    attributed_df = as_of_join(
        starts_df, logons_df, join_keys, "event_time", "logon_time", max_age=seconds
    )
    return attributed_df.drop("type_unknown")


def auth_volume_spikes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Score each computer's daily inbound authentication count against its previous ``days`` days.

    ``score`` is a z-score with the standard deviation floored at 1. Days without rows count as
    zero, and the first ``days`` days of the log are used only as a baseline.
    """
    auth_df = read_log(spark, folder, AUTH).select(
        col("dst_computer").alias("computer"), day_index()
    )
    counts_df = (
        auth_df.dropna().groupBy("computer", "day").agg(F.count("*").alias("auths"))
    )
    daily_counts = store(counts_df, first_day=F.min("day"))
    baseline_window = (
        Window.partitionBy("computer").orderBy("day").rangeBetween(-days, -1)
    )
    # Scale 0 keeps the variance exact, and the decimal type avoids overflow when squaring large counts.
    count = col("auths").cast("decimal(18, 0)")
    total, sum_squares = (
        zeroifnull(F.sum(value).over(baseline_window))
        for value in (count, count * count)
    )
    mean = total.cast("double") / days
    stddev = sqrt(sum_squares * days - total * total) / days
    return (
        daily_counts.frame.withColumns({"baseline_mean": mean, "baseline_sd": stddev})
        .withColumn("score", expr("(auths - baseline_mean) / greatest(baseline_sd, 1)"))
        .where(col("day") >= lit(daily_counts.metrics["first_day"]) + days)
    )
