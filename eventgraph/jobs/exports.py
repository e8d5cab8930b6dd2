"""Jobs that convert the graph to RDF triples and write them for a bulk loader.

If ``output`` is not set, a job writes to a scratch directory that exists until the application ends.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, try_add

from eventgraph.functions import terms
from eventgraph.functions.times import UNIX_EPOCH, WEEK
from eventgraph.model.commerce import COMMERCE
from eventgraph.model.mapping import GraphMapping
from eventgraph.model.schema import RdfStyle
from eventgraph.model.security import SECURITY, security_mapping
from eventgraph.operators.reshape import union_with_source_label, union_all
from eventgraph.operators.triples import to_terms, to_triples
from eventgraph.plans.build import build_graph
from eventgraph.plans.export import export_graph, read_exported_terms, write_graph
from eventgraph.plans.snapshot import build_subgraph
from eventgraph.scratch import new_scratch_path
from eventgraph.session import repartition_small_scan
from eventgraph.sources.archives import read_log_lines, unpack_logs
from eventgraph.sources.logs import AUTH, DNS, FLOWS, PROC, read_logs, read_table
from eventgraph.sources.rdf import parse_triples, read_lines, read_terms, write_terms
from eventgraph.sources.text_logs import open_logs


def graph_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the full graph of the five logs as gzipped RDF and return every written line.

    This is the main job. It writes one folder per node type, with the schema alongside. Each
    returned row has the ``folder`` and the three terms of a line, read back from the files.
    """
    output = output or new_scratch_path(spark, "export")
    export_graph(SECURITY, open_logs(spark, folder), output)
    return read_exported_terms(spark, output)


def graph_export_from_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the archived text logs, export their graph, and count the triples per predicate."""
    output = output or new_scratch_path(spark, "export")
    export_graph(
        SECURITY, open_logs(spark, unpack_logs(read_log_lines(spark, folder))), output
    )
    return _count_by_predicate(read_exported_terms(spark, output))


def graph_export_custom(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    collapse: Collection[str] = (AUTH.name, PROC.name, DNS.name),
    separator: str = r"[@\\]",
    compress: bool = False,
    process_durations: bool = True,
) -> DataFrame:
    """Export the graph with custom settings and count the triples per predicate.

    Compared with the standard export, the defaults invert which logs are deduplicated, also split
    user names on a backslash, write uncompressed text and add process durations.
    """
    output = output or new_scratch_path(spark, "export")
    mapping = security_mapping(collapse, separator, process_durations)
    export_graph(mapping, open_logs(spark, folder), output, RdfStyle(compress=compress))
    return _count_by_predicate(read_exported_terms(spark, output))


def _count_by_predicate(triples_df: DataFrame) -> DataFrame:
    return triples_df.groupBy("folder", "predicate").agg(
        count("*").alias("triples"), count_distinct("object").alias("distinct_objects")
    )


def typed_triples(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tags: Collection[str] = ("string", "integer", "long"),
) -> DataFrame:
    """Export the graph with XML Schema tags on the selected datatypes and return every line."""
    output = output or new_scratch_path(spark, "export")
    export_graph(
        SECURITY, open_logs(spark, folder), output, RdfStyle(tags=frozenset(tags))
    )
    return _read_lines_by_node_type(spark, output)


def datetime_triples(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    epoch: datetime = UNIX_EPOCH,
) -> DataFrame:
    """Export the graph with times as UTC datetimes and return the time-related triples."""
    output = output or new_scratch_path(spark, "export")
    export_graph(SECURITY, open_logs(spark, folder), output, RdfStyle(epoch=epoch))
    is_time_predicate = col("predicate").isin(
        "<time>", "<start>", "<end>", "<duration>"
    )
    return _read_lines_by_node_type(spark, output).where(is_time_predicate)


def _read_lines_by_node_type(spark: SparkSession, output: str) -> DataFrame:
    lines_by_type = {
        node_type.name: read_terms(spark, f"{output}/{node_type.folder}")
        for node_type in SECURITY.node_types
    }
    return union_with_source_label(lines_by_type, "node_type")


def graph_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_time: int = WEEK,
    last_time: int = 2 * WEEK - 1,
) -> DataFrame:
    """Export the events in a time range and the entities they reference, and return the entities.

    Both bounds are inclusive, and a flow is included if it overlaps the range. Entities keep their
    IDs from the full graph; ``incoming_edges`` counts only edges inside the snapshot.
    """
    logs = read_logs(spark, folder)
    start_time = col("event_time")
    filtered_logs = {}
    for name, log_df in logs.items():
        end_time = try_add(start_time, "duration") if name == FLOWS.name else start_time
        filtered_logs[name] = log_df.where(
            (start_time <= last_time) & (end_time >= first_time)
        )
    snapshot = build_subgraph(SECURITY, logs, filtered_logs)
    write_graph(snapshot, output or new_scratch_path(spark, "snapshot"))
    entity_tables = {
        entity.name: snapshot.tables[entity.name] for entity in SECURITY.entities
    }
    columns = ("node_type", "node_id", "user_name", "computer", "incoming_edges")
    return union_with_source_label(entity_tables, "node_type").select(*columns)


def node_triples(spark: SparkSession, folder: str, *type_names: str) -> DataFrame:
    """Return the ``node_type`` and serialized RDF terms of each triple of the given node types."""
    logs = read_logs(spark, folder)
    graph = build_graph(SECURITY, logs, type_names, for_export=True, one_query=True)
    return union_with_source_label(
        {name: to_terms(graph, name) for name in type_names}, "node_type"
    )


def entity_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for users, computers and computer-user pairs."""
    return node_triples(spark, folder, "User", "Computer", "ComputerUser").drop(
        "node_type"
    )


def event_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for authentication, process, DNS and compromise events."""
    return node_triples(
        spark, folder, "AuthEvent", "ProcessEvent", "DnsEvent", "CompromiseEvent"
    )


def user_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for users."""
    return node_triples(spark, folder, "User").drop("node_type")


def computer_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for computers."""
    return node_triples(spark, folder, "Computer").drop("node_type")


def computer_user_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for computer-user pairs."""
    return node_triples(spark, folder, "ComputerUser").drop("node_type")


def auth_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for authentication events."""
    return node_triples(spark, folder, "AuthEvent").drop("node_type")


def process_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for process start and end events."""
    return node_triples(spark, folder, "ProcessEvent").drop("node_type")


def dns_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for DNS lookups."""
    return node_triples(spark, folder, "DnsEvent").drop("node_type")


def compromise_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for known compromises."""
    return node_triples(spark, folder, "CompromiseEvent").drop("node_type")


def flow_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples for deduplicated network flows, including occurrence counts."""
    return node_triples(spark, folder, "FlowDuration").drop("node_type")


def single_folder_export(
    spark: SparkSession, folder: str, output: str | None = None, compress: bool = True
) -> DataFrame:
    """Write all entities to a single RDF folder as a site inventory and return its lines."""
    path = f"{output or new_scratch_path(spark, 'export')}/entities.rdf"
    write_terms(entity_triples(spark, folder), path, compress)
    return read_lines(spark, [path])


def table_to_triples(
    spark: SparkSession, folder: str, mapping: GraphMapping = COMMERCE
) -> DataFrame:
    """Return unserialized triples for any mapping whose sources are tables in ``folder``."""
    sources = {name: read_table(spark, folder, name) for name in mapping.source_names}
    graph = build_graph(mapping, sources, for_export=True)
    return union_all(to_triples(graph, name) for name in graph.tables)


def literal_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write full documents and web pages as RDF literals and parse them back from the files.

    ``restored_text`` must equal the original, which verifies that text is exported losslessly.
    """
    path = f"{output or new_scratch_path(spark, 'export')}/content.rdf"

    def build_triples(
        table: str, prefix: str, key_col: str, text_col: str
    ) -> DataFrame:
        df = read_table(
            spark, folder, table, f"{key_col} bigint, {text_col} string"
        ).dropna()
        return repartition_small_scan(df).select(
            terms.label(prefix, key_col).alias("subject"),
            lit("<content>").alias("predicate"),
            terms.literal(terms.escape(col(text_col))).alias("object"),
        )

    documents_df = build_triples("documents", "doc", "doc_id", "text")
    write_terms(
        documents_df.unionByName(build_triples("pages", "page", "page_id", "html")),
        path,
    )
    raw_literal = terms.split_terms(col("line_text"))["object"]
    lines_df = read_lines(spark, [path]).withColumn("literal", raw_literal)
    parsed_df = parse_triples(lines_df, keep=["literal"])
    return parsed_df.select("subject", "literal", col("object").alias("restored_text"))
