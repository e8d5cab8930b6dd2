"""Jobs that expose the intermediate steps of the log-to-node pipeline for inspection."""

from pyspark.sql import DataFrame, SparkSession

from eventgraph.functions.text import DEFAULT_SEPARATOR, split_user_name
from eventgraph.model.security import MENTIONS, SECURITY
from eventgraph.operators.duplicates import collapse, keep_duplicates
from eventgraph.operators.entities import (
    distinct_entities,
    extract_mentions,
    resolve_edges,
)
from eventgraph.operators.intervals import as_interval
from eventgraph.operators.numbering import add_dense_ids, add_unique_ids
from eventgraph.operators.reshape import union_with_source_label
from eventgraph.plans.build import build_entity_ids
from eventgraph.sources.logs import AUTH, DNS, FLOWS, PROC, LogSpec, read_log, read_logs

PAIR_KEYS = ("user_name", "computer")


def user_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the source and destination users of each authentication into one column."""
    return extract_mentions(read_logs(spark, folder, AUTH), MENTIONS, ["user_name"])


def pair_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every (user, computer) mention from all logs."""
    return extract_mentions(read_logs(spark, folder), MENTIONS, PAIR_KEYS)


def computer_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the nine computer columns of the five logs into one column."""
    return extract_mentions(read_logs(spark, folder), MENTIONS, ["computer"])


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (user, computer) pairs before ID assignment."""
    return distinct_entities(pair_mentions(spark, folder), PAIR_KEYS)


def user_identities(
    spark: SparkSession, folder: str, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Split each distinct user name into login and domain on ``separator``."""
    user_names = distinct_entities(pair_mentions(spark, folder), ["user_name"])
    return user_names.withColumns(split_user_name("user_name", separator))


def flow_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flow with its start and end time."""
    return as_interval(read_log(spark, folder, FLOWS))


def collapsed_rows(spark: SparkSession, folder: str, log: LogSpec = FLOWS) -> DataFrame:
    """Deduplicate a log, adding an occurrence count to rows that had duplicates."""
    return collapse(read_log(spark, folder, log))


def uncollapsed_rows(
    spark: SparkSession, folder: str, log: LogSpec = PROC
) -> DataFrame:
    """Return a log's rows as they enter the graph when deduplication is disabled."""
    return keep_duplicates(read_log(spark, folder, log))


def ordered_rows(spark: SparkSession, folder: str, log: LogSpec = DNS) -> DataFrame:
    """Assign consecutive IDs starting at 1 to a log's rows, ordered by all columns."""
    return add_dense_ids(read_log(spark, folder, log), list(log.types)).frame


def identified_rows(spark: SparkSession, folder: str, log: LogSpec = DNS) -> DataFrame:
    """Assign a unique ID to each row of a log without a shuffle."""
    return add_unique_ids(read_log(spark, folder, log))


def id_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name-to-ID lookup table for all entity types."""
    entity_ids = build_entity_ids(SECURITY, read_logs(spark, folder), SECURITY.entities)
    return union_with_source_label(
        {name: table.frame for name, table in entity_ids.items()}, "node_type"
    )


def resolved_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return DNS lookups with both computer names replaced by their IDs."""
    return _resolve_entity_ids(spark, folder, "DnsEvent")


def resolved_processes(spark: SparkSession, folder: str) -> DataFrame:
    """Return process events with each (user, computer) pair replaced by its ID."""
    return _resolve_entity_ids(spark, folder, "ProcessEvent")


def resolved_authentications(spark: SparkSession, folder: str) -> DataFrame:
    """Return authentications with the source and destination pairs replaced by their IDs."""
    return _resolve_entity_ids(spark, folder, "AuthEvent")


def _resolve_entity_ids(spark: SparkSession, folder: str, type_name: str) -> DataFrame:
    logs = read_logs(spark, folder)
    event_type = SECURITY[type_name]
    target_types = [
        SECURITY[name] for name in sorted({edge.target for edge in event_type.edges})
    ]
    resolved = resolve_edges(
        logs[event_type.source],
        event_type.edges,
        build_entity_ids(SECURITY, logs, target_types),
    )
    return resolved.drop(*[key for edge in event_type.edges for key in edge.keys])
