"""Pre-export data quality jobs: row counts, nulls, duplicates, unexpected values and time gaps."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    trim,
    try_divide,
)

from eventgraph.functions.times import period_index
from eventgraph.model.security import DEFAULT_COLLAPSE, MENTIONS, PROCESS_EVENT_TYPES
from eventgraph.operators.entities import extract_mentions
from eventgraph.operators.joins import lookup
from eventgraph.operators.profiling import (
    add_deduplication_advice,
    profile_columns,
    is_unexpected_value,
    permille,
    profile_duplicates,
    value_counts,
)
from eventgraph.operators.reshape import union_with_source_label, stack, union_all
from eventgraph.scratch import store
from eventgraph.sources.logs import AUTH, FLOWS, PROC, read_log, read_logs

NULL_CHECKS = {"nulls": isnull}
TEXT_QUALITY_CHECKS = {
    "empties": lambda text: text == "",
    "padded": lambda text: text.startswith(" ") | text.endswith(" "),
    "non_ascii": lambda text: octet_length(text) > length(text),
    "need_escaping": lambda text: text.rlike(r'[\\"\n\r\t]'),
}
CATEGORY_COLUMNS = {
    AUTH: ("auth_type", "logon_type", "auth_orientation", "outcome"),
    PROC: ("event_type",),
    FLOWS: ("protocol",),
}


def log_statistics(
    spark: SparkSession, folder: str, collapse: Collection[str] = DEFAULT_COLLAPSE
) -> DataFrame:
    """Report row, null, duplicate and unexpected event type counts, with deduplication advice.

    Returns one row per ``log_name`` and ``measure``. Deduplication shuffles the whole log, so
    ``collapse_missing`` and ``collapse_needless`` are 1 where the setting should be changed.
    """
    return compute_log_statistics(read_logs(spark, folder), collapse)


def compute_log_statistics(
    logs: Mapping[str, DataFrame], collapse: Collection[str]
) -> DataFrame:
    """Compute :func:`log_statistics` (``log_name``, ``measure``, ``amount``) from DataFrames."""
    reports = {}
    for name, log_df in logs.items():
        checks = {f"nulls:{column}": isnull(column) for column in log_df.columns}
        if name == PROC.name:
            checks["unexpected_types"] = is_unexpected_value(
                "event_type", PROCESS_EVENT_TYPES
            )
        profile_df = add_deduplication_advice(
            profile_duplicates(log_df, checks), name in collapse
        )
        if name == PROC.name:
            share = permille(col("unexpected_types"), col("rows"))
            profile_df = profile_df.withColumn("unexpected_permille", share)
        measures = [
            {"measure": lit(m), "amount": col(m).cast("bigint")}
            for m in profile_df.columns
        ]
        reports[name] = stack(profile_df, measures).where(
            "amount > 0 OR measure NOT LIKE 'nulls:%'"
        )
    all_rows_df = union_all(log_df.select() for log_df in logs.values())
    reports["all"] = all_rows_df.selectExpr("'rows' AS measure", "count(*) AS amount")
    return union_with_source_label(reports, "log_name")


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each log, with a grand total labeled ``all``."""
    counts = {
        name: log_df.groupBy().count()
        for name, log_df in read_logs(spark, folder).items()
    }
    totals = union_with_source_label(counts, "log_name").rollup("log_name")
    return totals.agg(F.sum("count").alias("row_count")).fillna({"log_name": "all"})


def column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count values per log column that are null, empty, padded, non-ASCII or need escaping."""
    profile_df = _profile_columns(spark, folder, TEXT_QUALITY_CHECKS)
    return profile_df.select(
        "log_name",
        "column_name",
        "row_count",
        "nulls",
        "null_share",
        *TEXT_QUALITY_CHECKS,
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and null rate for each column that contains nulls."""
    return _profile_columns(spark, folder, {}).where("nulls > 0").drop("row_count")


def _profile_columns(
    spark: SparkSession, folder: str, text_checks: Mapping
) -> DataFrame:
    logs = read_logs(spark, folder)
    profiles = {
        name: profile_columns(log_df, NULL_CHECKS, text_checks)
        for name, log_df in logs.items()
    }
    null_share = try_divide("nulls", "row_count")
    return union_with_source_label(profiles, "log_name").withColumn(
        "null_share", null_share
    )


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, duplicate groups and redundant rows in each log."""
    profiles = {
        name: profile_duplicates(log_df)
        for name, log_df in read_logs(spark, folder).items()
    }
    return union_with_source_label(profiles, "log_name").withColumnRenamed(
        "rows", "row_count"
    )


def collapse_settings_advice(
    spark: SparkSession, folder: str, collapse: Collection[str] = DEFAULT_COLLAPSE
) -> DataFrame:
    """Flag logs that have duplicates with deduplication disabled, or none with it enabled."""
    advice = {
        name: add_deduplication_advice(profile_duplicates(log_df), name in collapse)
        for name, log_df in read_logs(spark, folder).items()
    }
    return union_with_source_label(advice, "log_name").drop("rows", "surplus_rows")


def unexpected_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and truncated percentage of process events other than start or end."""
    unexpected_count = count_if(is_unexpected_value("event_type", PROCESS_EVENT_TYPES))
    return read_log(spark, folder, PROC).agg(
        count("*").alias("row_count"),
        unexpected_count.alias("unexpected"),
        (permille(unexpected_count, count("*")) / 10).alias("percent"),
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and first and last event time of each categorical column value.

    Useful for spotting truncated values and unexpected codes. ``share`` is relative to the log's
    total row count.
    """
    time_range_aggs = (
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    reports = []
    for log, columns in CATEGORY_COLUMNS.items():
        log_df = read_log(spark, folder, log)
        counts_df = value_counts(log_df, columns, *time_range_aggs).where(
            "value IS NOT NULL"
        )
        share = col("row_count") / log_df.groupBy().count().scalar()
        reports.append(
            counts_df.withColumns({"category": col("value"), "share": share})
        )
    columns = (
        "column_name",
        "category",
        "row_count",
        "share",
        "first_time",
        "last_time",
    )
    return union_all(reports).select(*columns)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that differ from their most frequent spelling only in case or surrounding spaces.

    The graph matches names exactly, so each variant creates a duplicate node for ``usual_name``.
    """
    mentions_df = extract_mentions(read_logs(spark, folder), MENTIONS).selectExpr(
        "user_name AS User", "computer AS Computer"
    )
    name_counts_df = store(
        mentions_df.unpivot([], mentions_df.columns, "node_type", "name")
        .dropna()
        .groupBy("node_type", "name")
        .agg(count("*").alias("mentions"))
        .withColumn("folded", lower(trim("name")))
    ).frame
    canonical_df = name_counts_df.groupBy("node_type", "folded").agg(
        min_by("name", struct(-col("mentions"), "name")).alias("usual_name"),
        F.max("mentions").alias("usual_mentions"),
        count("*").alias("spellings"),
    )
    variants_df = lookup(
        name_counts_df,
        store(canonical_df.where("spellings > 1")),
        ["node_type", "folded"],
    )
    return variants_df.where("name <> usual_name").drop("folded", "spellings")


def log_coverage_gaps(
    spark: SparkSession, folder: str, threshold_seconds: int = 1800
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive events in each log.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last event
    times are needed: 48 rows per log per day by default, regardless of log size.
    """
    event_times = {
        name: log_df.select("event_time")
        for name, log_df in read_logs(spark, folder).items()
    }
    bucket_window = Window.partitionBy("log_name").orderBy("cell")
    return (
        union_with_source_label(event_times, "log_name")
        .dropna()
        .groupBy(
            "log_name", period_index("event_time", threshold_seconds + 1).alias("cell")
        )
        .agg(
            F.min("event_time").alias("first_after"), F.max("event_time").alias("last")
        )
        .select(
            "log_name",
            lag("last").over(bucket_window).alias("last_before"),
            "first_after",
        )
        .withColumn("gap_seconds", expr("first_after - last_before"))
        .where(col("gap_seconds") > threshold_seconds)
    )
