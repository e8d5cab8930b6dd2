"""Jobs that build the security graph's node tables and report row counts and rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventgraph.functions.times import WEEK
from eventgraph.model.security import SECURITY, security_mapping
from eventgraph.operators.entities import find_incomplete_rows
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import union_with_source_label
from eventgraph.plans.build import build_graph, compute_graph_sizes
from eventgraph.plans.update import RUN_COLUMN, apply_run, read_stored_nodes
from eventgraph.scratch import new_scratch_path
from eventgraph.session import run_concurrently
from eventgraph.sources.logs import (
    AUTH,
    LOGS,
    PARTY_COLUMNS,
    PARTY_COLUMN_ALIASES,
    LogSpec,
    read_log,
    read_logs,
)

AUTH_SORT_COLUMNS = (
    "event_time src_user src_computer dst_user dst_computer auth_type logon_type auth_orientation "
    "outcome"
).split()


def _build_node_table(spark: SparkSession, folder: str, type_name: str) -> DataFrame:
    mapping = security_mapping(process_durations=True)
    return build_graph(mapping, read_logs(spark, folder), [type_name]).tables[type_name]


def users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct users in the logs, with login, domain and ids assigned in name order."""
    return _build_node_table(spark, folder, "User")


def computers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct computers across all logs, with ids assigned in name order."""
    return _build_node_table(spark, folder, "Computer")


def computer_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return user-computer pairs, numbered by user then computer, with foreign keys to both."""
    return _build_node_table(spark, folder, "ComputerUser")


def auth_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return authentication events, each linking a source and a destination user-computer pair.

    As with all event types, rows with a null timestamp or entity key are excluded, and ``node_id``
    is unique but may differ between runs.
    """
    return _build_node_table(spark, folder, "AuthEvent")


def process_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return process start and end events, each linked to its user-computer pair."""
    return _build_node_table(spark, folder, "ProcessEvent")


def dns_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return DNS lookups, each linking the source computer to the resolved computer."""
    return _build_node_table(spark, folder, "DnsEvent")


def compromise_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return known compromises, deduplicated with occurrence counts.

    Each links a user-computer pair to a target computer.
    """
    return _build_node_table(spark, folder, "CompromiseEvent")


def flow_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return network flows between computers as intervals, deduplicated with occurrence counts."""
    return _build_node_table(spark, folder, "FlowDuration")


def process_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return process lifetimes, including those whose start or end is unknown.

    A start immediately followed by an end for the same process, user and computer is one interval.
    Unmatched starts have a null ``end_time``, and unmatched ends have a null ``start_time``.
    """
    return _build_node_table(spark, folder, "ProcessDuration")


def graph_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows, properties, edges, nodes and triples per node type.

    ``triples`` is the number of lines an export will write, so it can be used to size a load in
    advance. The ``Total`` row sums all node types.
    """
    return compute_graph_sizes(SECURITY, read_logs(spark, folder))


def reproducible_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic, consecutive ids to authentications that have all required fields.

    The ids depend only on row content, ordered by :data:`AUTH_SORT_COLUMNS`, so two exports of the
    same log can be compared or referenced by id.
    """
    valid_df = read_log(spark, folder, AUTH).dropna(subset=AUTH.required)
    return add_dense_ids(valid_df.select(*AUTH_SORT_COLUMNS), AUTH_SORT_COLUMNS).frame


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine log rows with null required fields and list them with their missing columns.

    The full rows are written to one table per log under ``output``.
    """
    output = output or new_scratch_path(spark, "quarantine")

    def quarantine(log: LogSpec) -> tuple[str, DataFrame]:
        path = f"{output}/{log.name}_rejected.parquet"
        rejected = find_incomplete_rows(read_log(spark, folder, log), log.required)
        rejected.write.parquet(path, mode="overwrite")
        quarantined = spark.read.schema(rejected.schema).parquet(path)
        return log.name, quarantined.withColumnsRenamed(PARTY_COLUMN_ALIASES)

    rejected = union_with_source_label(
        dict(run_concurrently(spark, quarantine, LOGS)), "log_name"
    )
    return rejected.select("log_name", "missing_columns", "event_time", *PARTY_COLUMNS)


def incremental_graph_update(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split_time: int = 3 * WEEK,
) -> DataFrame:
    """Write the graph up to ``split_time``, merge in the later logs, and return its entities.

    Entities keep the ids assigned by the run that first added them, recorded in ``added_in_run``.
    For further runs, use :func:`~eventgraph.plans.update.apply_run` or the ``update`` command.
    """
    graph_path = output or new_scratch_path(spark, "graph")
    logs = read_logs(spark, folder)
    event_time = col("event_time")
    for run_id, batch_filter in enumerate(
        [(event_time < split_time) | event_time.isNull(), event_time >= split_time],
        start=1,
    ):
        apply_run(
            SECURITY,
            {name: log.where(batch_filter) for name, log in logs.items()},
            graph_path,
            run_id,
        )
    entity_tables = {
        entity.name: read_stored_nodes(spark, graph_path, entity.name)
        for entity in SECURITY.entities
    }
    entities = union_with_source_label(entity_tables, "node_type")
    return entities.select("node_type", "node_id", "user_name", "computer", RUN_COLUMN)
