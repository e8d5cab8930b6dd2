"""Jobs that read raw text logs, stage them as Parquet and report malformed lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from eventgraph.functions.text import parse_strict_integer
from eventgraph.operators.reshape import (
    union_with_source_label,
    union_all,
    explode_findings,
)
from eventgraph.scratch import new_scratch_path
from eventgraph.sources.archives import read_log_lines, unpack_logs
from eventgraph.sources.logs import AUTH, FLOWS, LOGS, PROC, LogSpec
from eventgraph.sources.text_logs import (
    field_count,
    is_blank,
    open_log,
    open_logs,
    text_fields,
)

LOG_COLUMNS = (
    "event_time src_user dst_user user_name src_computer dst_computer computer "
    "resolved_computer auth_type logon_type auth_orientation outcome process_name event_type "
    "duration src_port dst_port protocol packets bytes"
).split()


def stage_logs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the five archived text logs to Parquet and return the staged rows.

    Text is slow to scan and gzip is not splittable, so later runs read the Parquet copies. Each
    non-blank line produces a row: missing fields and invalid numbers become null, and extra fields
    are dropped.
    """
    staged_logs = open_logs(
        spark, unpack_logs(read_log_lines(spark, folder)), stage_folder=output
    )
    logs_by_file = {log.file_name: staged_logs[log.name] for log in LOGS}
    return union_with_source_label(logs_by_file, "file_name").select(
        "file_name", *LOG_COLUMNS
    )


def text_log(spark: SparkSession, folder: str, log: LogSpec = FLOWS) -> DataFrame:
    """Parse one archived text log into typed rows without staging it."""
    return open_log(
        spark, unpack_logs(read_log_lines(spark, folder), [log]), log, stage=False
    )


def staged_log(spark: SparkSession, folder: str, log: LogSpec = AUTH) -> DataFrame:
    """Stage one archived log as Parquet and return the typed rows from the staged copy."""
    return open_log(spark, unpack_logs(read_log_lines(spark, folder), [log]), log)


def reopened_log(spark: SparkSession, folder: str, log: LogSpec = PROC) -> DataFrame:
    """Stage one archived log in a separate directory, then reopen it without the source text."""
    staging_path = new_scratch_path(spark, "stage")
    open_log(
        spark,
        unpack_logs(read_log_lines(spark, folder), [log]),
        log,
        stage_folder=staging_path,
    )
    return open_log(spark, staging_path, log)


def log_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema, row count and time range of each log in ``folder``."""
    logs = open_logs(spark, folder, stage=False)
    summaries = {
        log.name: logs[log.name].agg(
            lit(log.schema).alias("column_types"),
            count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        for log in LOGS
    }
    return union_with_source_label(summaries, "log_name")


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw lines that permissive parsing would skip, pad, truncate or partly null out.

    ``problem`` is the first match among ``blank``, ``too_few_fields``, ``too_many_fields``,
    ``bad_number`` and ``masked_port``. The missing-value marker is treated as valid.
    """
    lines_df = read_log_lines(spark, folder)
    return union_all(_find_malformed_lines(lines_df, log) for log in LOGS)


def _find_malformed_lines(lines_df: DataFrame, log: LogSpec) -> DataFrame:
    line = col("line_text")
    num_fields = col("found")

    def has_parse_error(sql_type: str) -> Column:
        fields = [
            col(f"fields.{name}")
            for name, dtype in log.types.items()
            if dtype == sql_type
        ]
        conditions = (
            field.isNotNull() & parse_strict_integer(field, sql_type).isNull()
            for field in fields
        )
        return reduce(or_, conditions, lit(False))

    problem = (
        when(is_blank(line), "blank")
        .when(num_fields < len(log.types), "too_few_fields")
        .when(num_fields > len(log.types), "too_many_fields")
        .when(has_parse_error("bigint"), "bad_number")
        .when(has_parse_error("int"), "masked_port")
    )
    log_lines_df = lines_df.where(col("file_name") == log.file_name)
    parsed_df = log_lines_df.withColumns(
        {"fields": text_fields(line, log), "found": field_count(line)}
    )
    return explode_findings(parsed_df, "problem", problem).select(
        "line_id", "file_name", "problem"
    )
