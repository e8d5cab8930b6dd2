"""Streaming ingestion of raw log files and RDF lines, and deduplication of flows."""

import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct

from eventgraph.operators.duplicates import collapse
from eventgraph.operators.entities import missing_columns
from eventgraph.operators.intervals import as_interval
from eventgraph.operators.reshape import union_with_source_label, union_all
from eventgraph.session import run_concurrently
from eventgraph.sources.logs import FLOWS, LOGS, LogSpec
from eventgraph.sources.rdf import parse_triples
from eventgraph.sources.text_logs import parse_log
from eventgraph.streaming.runner import (
    StreamJob,
    with_expiry_watermark,
    file_stream_options,
    build_upsert_job,
)
from eventgraph.streaming.tables import AppendTable

FLOW_KEY = (
    "src_computer dst_computer src_port dst_port protocol packets bytes "
    "start_time end_time duration"
).split()
QUARANTINE_SCHEMA = (
    "file_name string, delivery int, missing_columns string, line_text string"
)

# <delivery number>/<log file>, where the file may be gzipped or be a folder of part files.
_FILE_NAMES = "|".join(re.escape(log.file_name) for log in LOGS)
_DELIVERY_PATH_PATTERN = (
    rf"/(-?\d+)/(?:file_name=)?({_FILE_NAMES})(?:\.gz)?(?:/[^/]+)?$"
)


def ingest_logs(spark: SparkSession, input_path: str, folder: str) -> StreamJob:
    """Append text logs arriving at paths like ``<input_path>/<delivery>/auth.txt`` to tables.

    Rows missing a required column are quarantined with their raw line. The job's result counts
    accepted and rejected rows per file and delivery.
    """
    path = col("_metadata.file_path")
    raw_stream = (
        spark.readStream.options(recursiveFileLookup=True, **file_stream_options(spark))
        .text(f"{input_path}/*")
        .select(
            regexp_extract(path, _DELIVERY_PATH_PATTERN, 1)
            .try_cast("int")
            .alias("delivery"),
            regexp_extract(path, _DELIVERY_PATH_PATTERN, 2).alias("file_name"),
            col("value").alias("line_text"),
        )
    )
    tables = {
        log.file_name: AppendTable(
            spark, f"{folder}/{log.table}", f"{log.schema}, delivery int"
        )
        for log in LOGS
    }
    quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        is_valid = col("missing_columns") == ""
        with ExitStack() as cleanup:
            cleanup.callback(lines.persist().unpersist)

            def ingest_log(log: LogSpec) -> DataFrame:
                log_lines = lines.where(col("file_name") == log.file_name)
                parsed = parse_log(log_lines, log, lines.columns).select(
                    "*", missing_columns(log.required)
                )
                cleanup.callback(parsed.persist().unpersist)
                tables[log.file_name].append(parsed.where(is_valid), batch_id)
                return parsed.where(~is_valid).select(*quarantine.schema.names)

            quarantine.append(
                union_all(run_concurrently(spark, ingest_log, LOGS)), batch_id
            )

    def build_summary() -> DataFrame:
        accepted = union_with_source_label(
            {name: t.read() for name, t in tables.items()}, "file_name"
        )
        return (
            union_all([accepted, quarantine.read()])
            .groupBy("file_name", "delivery")
            .agg(
                count("event_time").alias("accepted"),
                count("missing_columns").alias("rejected"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )

    return StreamJob(raw_stream, folder, process_batch, build_summary)


def deduplicate_flows(
    flows: DataFrame, folder: str, lateness: int | None = None
) -> StreamJob:
    """Maintain a table of distinct flows, incrementing ``occurrences`` as duplicates arrive."""
    intervals = as_interval(flows.dropna(subset=FLOWS.required))
    flow_counts = collapse(
        with_expiry_watermark(intervals.select(*FLOW_KEY), col("start_time"), lateness)
    )
    return build_upsert_job(flow_counts, FLOW_KEY, folder)


def upsert_triples(lines: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest value (highest ``line_id``) for each subject and predicate."""
    keys = ["subject", "predicate"]
    latest = F.max(struct("line_id", "object", "is_edge")).alias("latest")
    aggregated = parse_triples(lines, keep=["line_id"]).groupBy(*keys).agg(latest)
    latest_triples = aggregated.select(
        *keys, "latest.object", "latest.is_edge", "latest.line_id"
    )
    return build_upsert_job(latest_triples, keys, folder)
