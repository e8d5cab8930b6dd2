"""Jobs that ingest RDF files: scan, validate and load them, or assign vertex IDs for graph tools."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from eventgraph.algorithms.edges import join_vertex_attributes
from eventgraph.functions.text import parse_strict_integer
from eventgraph.model.mapping import TYPE_PREDICATE, Graph
from eventgraph.model.schema import EDGE, SQL_TYPES, GraphSchema
from eventgraph.model.security import SECURITY, security_mapping
from eventgraph.operators.assembly import (
    assemble,
    assembled_graph,
    faults,
    padded,
    split_by_type,
)
from eventgraph.operators.joins import HotKeys, fits_broadcast, lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import union_with_source_label, stack
from eventgraph.operators.traversal import NODE, Lookup, follow, nodes
from eventgraph.plans.export import (
    export_graph,
    list_exported_folders,
    read_exported_schema,
)
from eventgraph.plans.load import QUARANTINE, bulk_load, holds_load, open_loaded
from eventgraph.scratch import Stored, new_scratch_path, store
from eventgraph.sources.archives import (
    read_archived_triples,
    read_declared_schema,
    read_rdf_lines,
    unpack_rdf,
)
from eventgraph.sources.rdf import read_lines, parse_triples_permissive
from eventgraph.sources.text_logs import open_logs

FULL_SECURITY_MAPPING = security_mapping(process_durations=True)
SECURITY_SCHEMA = GraphSchema.of(FULL_SECURITY_MAPPING.node_types)

# Patterns for inferring a literal's value type from its datatype tag or, if untagged, its text.
DATATYPE_TAG_PATTERNS = {
    "float": "double|float|decimal",
    "dateTime": "date|dateTime",
    "string": "string",
}
LITERAL_PATTERNS = {
    "float": r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "dateTime": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9:.]+(Z|[+-][0-9:]+)?)?",
}

# Output columns for loaded security graph nodes, shared by all node types.
NODE_OUTPUT_COLUMNS = (
    "subject node_type id login domain user_node computer_node computer_user_node "
    "source_computer_user_node destination_computer_user_node source_computer_node "
    "destination_computer_node resolved_computer_node auth_type logon_type auth_orientation "
    "outcome process_name event_type source_port destination_port protocol packets bytes "
    "event_time start_time end_time duration occurrences"
).split()


def open_graph(
    spark: SparkSession,
    folder: str,
    predicates: Collection[str] | None = None,
    type_names: Collection[str] | None = None,
    lookups: Sequence[Lookup] = (),
    type_predicate: str = TYPE_PREDICATE,
) -> Graph:
    """Read a graph from previously loaded tables in ``folder``, falling back to its RDF archive.

    The remaining arguments are pushdown filters for the archive: only lines with the given
    predicates are parsed, and only nodes of the given types that match any lookup are kept.
    """
    if holds_load(spark, folder):
        return padded(spark, open_loaded(spark, folder), SECURITY_SCHEMA)
    schema, expected_schema = (
        read_declared_schema(spark, folder, type_predicate),
        SECURITY_SCHEMA,
    )
    if predicates is not None:
        schema, expected_schema = schema.only(predicates), expected_schema.only(
            predicates
        )
        predicates = {type_predicate, *predicates}
    node_filter = col("node_type").isin(list(type_names or schema.type_names))
    if lookups:
        columns = {pred.predicate_name: col(pred.column) for pred in schema.predicates}
        valid_lookups = [spec for spec in lookups if spec.predicate in columns]
        conditions = [spec.matches(columns[spec.predicate]) for spec in valid_lookups]
        node_filter &= reduce(or_, conditions, lit(False))
    graph = assembled_graph(
        read_archived_triples(spark, folder, predicates), schema, node_filter
    )
    return padded(spark, graph, expected_schema)


def rdf_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse plain and gzipped RDF files into triples and quarantine malformed lines.

    Predicates are stripped of brackets and literals are unescaped. A malformed line produces a row
    with only ``bad_line`` set; blank lines and comments are skipped.
    """
    output = output or new_scratch_path(spark, "scan")
    parsed_df = parse_triples_permissive(
        read_lines(spark, unpack_rdf(read_rdf_lines(spark, folder)))
    )
    malformed_df = parsed_df.select("bad_line").dropna()
    malformed_df.write.parquet(f"{output}/{QUARANTINE}", mode="overwrite")
    return parsed_df


def validate_triples(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Return all schema violations in the archived RDF, as a check before a long-running load.

    ``problem`` is ``undeclared_predicate``, ``misplaced_predicate``, ``repeated_predicate``,
    ``wrong_value_type``, ``dangling_edge``, ``missing_type`` or ``unknown_type``.
    """
    triples = store(read_archived_triples(spark, folder).drop("datatype"))
    return faults(triples.frame, read_declared_schema(spark, folder, type_predicate))


def inferred_graph_schema(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Infer a schema from the archived RDF, to draft a new schema or review the declared one.

    Returns one row per observed node type and predicate, with the number of ``nodes`` that have it,
    their ``coverage`` of the type, the most common ``value_type``, and the number of nodes with a
    value of another type (``exceptions``). A literal's type is inferred from its tag or format;
    ties favor strings over numeric types.
    """
    triples_df = read_archived_triples(spark, folder).withColumn(
        "kind", _infer_value_type()
    )
    is_type_triple = (col("predicate") == type_predicate) & ~col("is_edge")
    type_checks = {value_type: col("kind") == value_type for value_type in SQL_TYPES}
    type_flags = store(
        triples_df.groupBy("subject", "predicate").agg(
            F.max(when(is_type_triple, col("object"))).alias("node_type"),
            *[
                bool_or(check).alias(f"has_{value_type}")
                for value_type, check in type_checks.items()
            ],
        )
    )
    node_types = type_flags.where("node_type IS NOT NULL").select(
        "subject", "node_type"
    )
    predicates_df = type_flags.frame.where(col("predicate") != type_predicate).drop(
        "node_type"
    )
    has_single_type = (
        expr(" + ".join(f"int(has_{value_type})" for value_type in type_checks)) == 1
    )
    type_counts = [
        struct(
            count_if(f"has_{value_type}").alias("having"),
            lit(value_type).alias("kind"),
            count_if(col(f"has_{value_type}") & has_single_type).alias("nodes"),
        )
        for value_type in type_checks
    ]
    predicate_stats_df = (
        lookup(predicates_df, node_types, ["subject"])
        .groupBy("node_type", "predicate")
        .agg(count("*").alias("nodes"), greatest(*type_counts).alias("best"))
    )
    node_counts_df = node_types.frame.groupBy("node_type").count()
    return predicate_stats_df.join(node_counts_df, "node_type").selectExpr(
        "node_type",
        "predicate",
        "nodes",
        "nodes / count AS coverage",
        "best.kind AS value_type",
        "nodes - best.nodes AS exceptions",
    )


def _infer_value_type() -> Column:
    value_type = when(col("is_edge"), EDGE)
    text = col("object")
    for name, pattern in DATATYPE_TAG_PATTERNS.items():
        value_type = value_type.when(col("datatype").rlike(rf"[#:]({pattern})\z"), name)
    value_type = value_type.when(parse_strict_integer(text).isNotNull(), "int")
    for name, pattern in LITERAL_PATTERNS.items():
        value_type = value_type.when(text.rlike(rf"\A{pattern}\z"), name)
    return value_type.otherwise("string")


def rdf_bulk_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    type_predicate: str = TYPE_PREDICATE,
) -> DataFrame:
    """Load the archived RDF files into one table per node type and return the written nodes.

    Subjects without a known type and triples that violate the schema are rejected. If a predicate
    has multiple values, the maximum is kept. Columns ending in ``_node`` contain node labels.
    """
    path_patterns = unpack_rdf(read_rdf_lines(spark, folder))
    output = output or new_scratch_path(spark, "load")
    graph = bulk_load(
        spark,
        read_declared_schema(spark, folder, type_predicate),
        path_patterns,
        output,
    )
    tables = padded(spark, graph, SECURITY_SCHEMA).tables
    return union_with_source_label(tables, "node_type").select(*NODE_OUTPUT_COLUMNS)


def nodes_of_type(
    spark: SparkSession, folder: str, type_name: str = "FlowDuration"
) -> DataFrame:
    """Build the typed table for one node type directly from the archived triples."""
    schema = read_declared_schema(spark, folder)
    predicates = [
        predicate.predicate_name for predicate in schema.carried_by(type_name)
    ]
    schema = schema.only(predicates)
    assembled = assemble(
        read_archived_triples(spark, folder, [schema.type_predicate, *predicates]),
        schema,
    )
    nodes_df = padded(spark, split_by_type(assembled, schema), SECURITY_SCHEMA).tables[
        type_name
    ]
    return nodes_df.select("subject", *sorted(nodes_df.columns[1:]))


def graph_edge_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign 1-based IDs to node labels, write ``vertices`` and ``edges``, and return the edges."""
    output = output or new_scratch_path(spark, "edge-list")
    is_edge = col("is_edge")
    projected_df = read_archived_triples(spark, folder).select(
        "subject",
        *[when(is_edge, col(name)).alias(name) for name in ("predicate", "object")],
    )
    distinct_df = store(projected_df.distinct()).frame
    labels_df = distinct_df.select(
        explode(array("subject", "object")).alias("label")
    ).dropna()
    vertices = add_dense_ids(labels_df.distinct(), ["label"], name="id")
    label_edges_df = distinct_df.dropna().withColumnsRenamed(
        {"subject": "src", "object": "dst"}
    )
    edges_df = join_vertex_attributes(label_edges_df, vertices, "label").select(
        "src_id", "predicate", "dst_id"
    )
    vertices.frame.write.parquet(f"{output}/vertices", mode="overwrite")
    edges_df.write.parquet(f"{output}/edges", mode="overwrite")
    return spark.read.schema(edges_df.schema).parquet(f"{output}/edges")


def graph_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the logs as RDF, reload the files, and summarize the loaded authentication events."""
    output = output or new_scratch_path(spark, "round-trip")
    rdf_path = f"{output}/rdf"
    export_graph(SECURITY, open_logs(spark, folder), rdf_path)
    schema = read_exported_schema(spark, rdf_path)
    folders = list_exported_folders(spark, rdf_path)
    return summarize_authentications(
        bulk_load(spark, schema, folders, f"{output}/loaded")
    )


def resolve_pair_names(graph: Graph, without: Sequence[str] = ()) -> Stored:
    """Map each ``pair_node`` to its ``user_node``, ``user_name``, ``domain`` and ``computer``.

    Precomputing these two joins means the much larger event tables need only one. Columns listed
    in ``without`` are dropped.
    """
    pairs_df = nodes(
        graph, "ComputerUser", pair_node=NODE, user_node="user", host="computer"
    )
    pairs_df = follow(
        graph, pairs_df, "user_node", "User", user_name="id", domain="domain"
    )
    pairs_df = follow(graph, pairs_df, "host", "Computer", computer="id")
    return store(pairs_df.drop("host", *without), compact=True)


def summarize_authentications(graph: Graph) -> DataFrame:
    """Return event and failure counts and first and last times per source and destination pair.

    Events are aggregated by node before names are joined, so the joins process far fewer rows.
    Self-loops (same source and destination pair) need only one name lookup.
    """
    pair_names = resolve_pair_names(graph, without=["user_node", "domain"])
    events_df = nodes(
        graph,
        "AuthEvent",
        src="sourceComputerUser",
        dst="destinationComputerUser",
        outcome="outcome",
        time="time",
    )
    summary_df = events_df.groupBy("src", "dst").agg(
        count("*").alias("events"),
        count_if(col("outcome") == "Fail").alias("failures"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    # Salt the same keys for both endpoints so all joins reuse one shuffle of the lookup table.
    endpoints_df = stack(
        events_df, [{"pair_node": col(side)} for side in ("src", "dst")]
    )
    hot_keys = (
        None if fits_broadcast(pair_names) else HotKeys.of(endpoints_df, ["pair_node"])
    )

    def join_names(df: DataFrame, side: str) -> DataFrame:
        aliases = {
            side: "pair_node",
            f"{side}_user": "user_name",
            f"{side}_computer": "computer",
        }
        return lookup(df, pair_names.select(**aliases), [side], key_source=hot_keys)

    src_cols = ["src_user", "src_computer"]
    metric_cols = summary_df.columns[2:]
    remote_df = join_names(join_names(summary_df.where("src <> dst"), "src"), "dst")
    local_df = join_names(summary_df.where("src = dst"), "src").select(
        *src_cols, *src_cols, *metric_cols
    )
    return remote_df.select(*src_cols, "dst_user", "dst_computer", *metric_cols).union(
        local_df
    )
