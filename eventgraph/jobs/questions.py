"""Graph query jobs: edge traversals, pattern matching and lookups by property value.

Jobs that take a ``type_predicate`` query a loaded graph. Their folder contains either the output of
a load, whose tables they read directly, or an RDF archive, from which they load what they need.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from eventgraph.functions.text import split_user_name
from eventgraph.functions.times import DAY, WEEK, seconds_since, format_log_time
from eventgraph.jobs.loading import resolve_pair_names, open_graph, rdf_bulk_load
from eventgraph.model.mapping import TYPE_PREDICATE, Graph
from eventgraph.model.security import MENTIONS, SECURITY
from eventgraph.operators.entities import distinct_entities, extract_mentions
from eventgraph.operators.joins import lookup, left_join_children
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import (
    union_with_source_label,
    empty_dataframe,
    union_all,
)
from eventgraph.operators.traversal import (
    NODE,
    Lookup,
    Step,
    count_paths,
    find,
    first_nodes,
    follow,
    follow_back,
    nodes,
)
from eventgraph.plans.build import build_graph, extract_entity_mentions, incoming_edges
from eventgraph.plans.load import holds_load
from eventgraph.scratch import SizedFrame, Stored, measure, new_scratch_path, store
from eventgraph.session import run_concurrently
from eventgraph.sources.archives import read_archived_triples
from eventgraph.sources.logs import (
    AUTH,
    PARTY_COLUMNS,
    PARTY_COLUMN_ALIASES,
    PROC,
    REDTEAM,
    read_logs,
)
from eventgraph.sources.time_store import read_time_range, write_time_store

SOURCE = "sourceComputerUser"
DESTINATION = "destinationComputerUser"
LOGON_NODE_TYPES = ("User", "Computer", "ComputerUser", "AuthEvent")
PAIR_PREDICATES = ("user", "computer", "id", "domain")
TEXT_LOOKUPS = (
    Lookup.exactly("id", "K7"),
    Lookup.exactly("id", "BACKUPSVC"),
    Lookup.exactly("login", "GUEST ACCESS"),
    Lookup.exactly("authType", "NTLM"),
    Lookup.exactly("outcome", "Fail"),
    Lookup.exactly("processName", "X3"),
)
NUMBER_LOOKUPS = (
    Lookup("time", 7 * DAY, 8 * DAY - 1),
    Lookup("duration", greatest=1),
    Lookup("bytes", least=100_000),
    Lookup("occurrences", least=3),
    Lookup.exactly("destinationPort", 445),
)
SUCCESSFUL_LOGON = (
    Lookup.exactly("authOrientation", "LogOn"),
    Lookup.exactly("outcome", "Success"),
)
DEFAULT_PATH_QUERIES = (
    (
        Step("User", where=[Lookup.exactly("domain", "ANNEX1")]),
        Step("ComputerUser", "~user"),
        Step("AuthEvent", f"~{SOURCE}", SUCCESSFUL_LOGON),
        Step("ComputerUser", DESTINATION),
        Step("Computer", "computer"),
    ),
    (
        Step("CompromiseEvent"),
        Step("Computer", "destinationComputer"),
        Step("FlowDuration", "~sourceComputer", [Lookup("bytes", least=1000)]),
        Step("Computer", "destinationComputer"),
    ),
    (
        Step("Computer", where=[Lookup.exactly("id", "K7")]),
        Step("ComputerUser", "~computer"),
        Step("User", "user"),
    ),
    (
        Step(
            "ProcessEvent",
            where=[
                Lookup.exactly("processName", "X1"),
                Lookup("time", DAY, 3 * WEEK - 1),
            ],
        ),
        Step("ComputerUser", "computerUser"),
        Step("Computer", "computer"),
        Step("DnsEvent", "~sourceComputer"),
        Step("Computer", "resolvedComputer"),
    ),
)


def _load_first_user_activity(
    spark: SparkSession, folder: str, count: int
) -> tuple[SizedFrame, Stored, DataFrame]:
    """Load the first ``count`` users by name, their computers and their complete auth events.

    Users are selected first so that the remaining data is filtered before the shuffle.
    """
    logs = read_logs(spark, folder, AUTH, PROC, REDTEAM)
    user_names_df = distinct_entities(
        extract_mentions(logs, MENTIONS, ["user_name"]), ["user_name"]
    )
    users = add_dense_ids(
        user_names_df.orderBy("user_name").limit(count), ["user_name"]
    )
    pairs_df = extract_mentions(logs, MENTIONS, ["user_name", "computer"]).dropna()
    logins = store(lookup(pairs_df, users, ["user_name"], "semi").distinct())
    events_df = (
        logs[AUTH.name]
        .dropna(subset=AUTH.required)
        .selectExpr(
            "src_user AS user_name",
            "src_computer AS computer",
            "dst_user",
            "dst_computer",
        )
    )
    return users, logins, lookup(events_df, users, ["user_name"], "semi")


def user_logons(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the login computers and authentication destinations of the first ``count`` users.

    Returns one row per authentication. A login without authentications, or a user without logins,
    produces one row with nulls.
    """
    users, logins, events_df = _load_first_user_activity(spark, folder, count)
    login_events_df = left_join_children(logins, events_df, ["user_name", "computer"])
    unmatched_users_df = users.frame.select("user_name").join(
        logins.frame, "user_name", "anti"
    )
    return (
        login_events_df.unionByName(unmatched_users_df, allowMissingColumns=True)
        .withColumns(split_user_name("user_name"))
        .withColumnRenamed("computer", "login_computer")
        .select(
            "user_name", "login", "domain", "login_computer", "dst_user", "dst_computer"
        )
    )


def user_logons_nested(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return :func:`user_logons` as one document per user, with nested logins and destinations.

    Destinations are aggregated to distinct values with counts and expanded only in the final
    document. Each document must fit in one row, so use the flat form for high-volume accounts.
    """
    users, logins, events_df = _load_first_user_activity(spark, folder, count)
    target = struct(
        col("dst_computer").alias("computer"), col("dst_user").alias("user_name")
    )
    target_counts_df = (
        events_df.groupBy("user_name", "computer", target.alias("target"))
        .agg(F.count("*").cast("int").alias("times"))
        .groupBy("user_name", "computer")
        .agg(sort_array(collect_list(struct("target", "times"))).alias("visits"))
    )
    user_logins_df = (
        logins.frame.join(target_counts_df, ["user_name", "computer"], "left")
        .groupBy("user_name")
        .agg(sort_array(collect_list(struct("computer", "visits"))).alias("logins"))
    )

    def expand_targets(login: Column) -> Column:
        repeated_targets = transform(
            login.visits, lambda visit: array_repeat(visit.target, visit.times)
        )
        logs_onto = coalesce(flatten(repeated_targets), array())
        return struct(login.computer.alias("computer"), logs_onto.alias("logs_onto"))

    return (
        users.frame.join(user_logins_df, "user_name", "left")
        .withColumns(split_user_name("user_name"))
        .withColumn("logins", coalesce(transform("logins", expand_targets), array()))
        .select("node_id", "user_name", "login", "domain", "logins")
    )


def first_users(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the users with the lowest IDs, as a starting point for exploring the graph."""
    graph = build_graph(SECURITY, read_logs(spark, folder), ["User"])
    projection = {
        "node_id": NODE,
        "user_name": "id",
        "login": "login",
        "domain": "domain",
    }
    return first_nodes(graph, "User", count, **projection)


def _open_logon_graph(
    spark: SparkSession, folder: str, type_predicate: str, *extra_predicates: str
) -> Graph:
    predicates = [*PAIR_PREDICATES, DESTINATION, *extra_predicates]
    return open_graph(
        spark, folder, predicates, LOGON_NODE_TYPES, type_predicate=type_predicate
    )


def loaded_user_logons(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Return each loaded user's logins and their authentication destinations."""
    graph = _open_logon_graph(spark, folder, type_predicate, SOURCE)
    pairs = resolve_pair_names(graph)
    users = measure(nodes(graph, "User", user_node=NODE, user_name="id"))
    login_pairs = pairs.select(
        "user_node", login_node="pair_node", login_computer="computer"
    )
    logins_df = store(left_join_children(users, login_pairs.frame, ["user_node"])).frame
    events_df = follow_back(
        graph, logins_df, "login_node", SOURCE, ["AuthEvent"], to=DESTINATION
    )
    targets = pairs.select(
        to="pair_node", dst_user="user_name", dst_computer="computer"
    )
    target_keys_df = nodes(graph, "AuthEvent", to=DESTINATION)
    return lookup(events_df, targets, ["to"], "left", key_source=target_keys_df).drop(
        "to", "child_type"
    )


def loaded_user_logons_nested(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Return one document per loaded user, with ``logins`` and their ``logs_onto`` destinations.

    Each level identifies nodes by label and is sorted by ``pair_node``. A destination pair appears
    once with its ``events`` count, so document size scales with distinct routes, not log size.
    A pair's unresolved user or computer is null. Arrays may be empty but are never null.
    """
    graph = _open_logon_graph(spark, folder, type_predicate, SOURCE, "login")
    resolved_df = nodes(
        graph, "ComputerUser", pair_node=NODE, owner="user", host="computer"
    )
    resolved_df = follow(
        graph, resolved_df, "host", "Computer", computer_node=NODE, computer="id"
    )
    resolved_df = follow(
        graph, resolved_df, "owner", "User", user_node=NODE, user_name="id"
    )
    pairs = store(resolved_df.drop("owner", "host"))

    def collect_structs(
        df: DataFrame, group_key: str, array_column: str, *fields: str
    ) -> DataFrame:
        return df.groupBy(group_key).agg(
            sort_array(collect_list(struct(*fields))).alias(array_column)
        )

    def join_array_column(parents_df: DataFrame, arrays_df: DataFrame) -> DataFrame:
        join_key, array_column = arrays_df.columns
        return parents_df.join(arrays_df, join_key, "left").withColumn(
            array_column, coalesce(array_column, array())
        )

    events_df = nodes(graph, "AuthEvent", login=SOURCE, pair_node=DESTINATION).dropna()
    routes_df = events_df.groupBy("login", "pair_node").agg(
        F.count("*").alias("events")
    )
    enriched_routes_df = lookup(routes_df, pairs, ["pair_node"], key_source=events_df)
    targets_df = collect_structs(
        enriched_routes_df, "login", "logs_onto", *pairs.frame.columns, "events"
    )
    user_pairs_df = pairs.frame.dropna(subset="user_node")
    logins_df = join_array_column(
        user_pairs_df, targets_df.withColumnRenamed("login", "pair_node")
    )
    fields = ("pair_node", "computer_node", "computer", "logs_onto")
    users_df = nodes(
        graph, "User", user_node=NODE, user_name="id", login="login", domain="domain"
    )
    return join_array_column(
        users_df, collect_structs(logins_df, "user_node", "logins", *fields)
    )


def query_loaded_graph(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    path_queries: Sequence[Sequence[Step]] = DEFAULT_PATH_QUERIES,
    type_predicate: str = TYPE_PREDICATE,
) -> DataFrame:
    """Run path queries (chains of node types, edges and filters) on a loaded graph's tables.

    Returns one row per query (``question``, numbered from 1) and end node, with the node's label,
    its ``id`` if any, and the number of distinct ``paths`` ending there. An RDF archive is first
    loaded into ``output``, which later calls can pass as their ``folder``.
    """
    if not holds_load(spark, folder):
        archive = folder
        folder = output or new_scratch_path(spark, "load")
        rdf_bulk_load(spark, archive, folder, type_predicate)
    graph = open_graph(spark, folder)

    def run_query(index: int) -> DataFrame:
        path_counts_df = count_paths(graph, path_queries[index], subject=NODE, id="id")
        return path_counts_df.withColumn("question", lit(index + 1))

    empty_df = empty_dataframe(
        spark, "question int, subject string, id string, paths bigint"
    )
    return union_all(
        [empty_df, *run_concurrently(spark, run_query, range(len(path_queries)))]
    )


def follow_edge(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Join each loaded authentication to its destination pair and that pair's user and computer.

    If an edge is missing or has no loaded target of the expected type, the row is kept with nulls.
    """
    graph = _open_logon_graph(spark, folder, type_predicate, "time")
    events_df = nodes(
        graph, "AuthEvent", subject=NODE, event_time="time", to=DESTINATION
    )
    pairs = resolve_pair_names(graph)
    targets = pairs.select(
        "pair_node", "user_name", "domain", "computer", to="pair_node"
    )
    return lookup(events_df, targets, ["to"], "left").drop("to")


def follow_filtered(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Join each loaded computer to the compromises targeting it, excluding flows on the same edge.

    A computer that was never a target has one row with null event columns.
    """
    edge = "destinationComputer"
    node_types = ["CompromiseEvent", "Computer"]
    predicates = ["id", edge, "time", "occurrences"]
    graph = open_graph(
        spark, folder, predicates, node_types, type_predicate=type_predicate
    )
    computers_df = nodes(graph, "Computer", computer_node=NODE, computer="id")
    projection = {
        "event_node": NODE,
        "event_time": "time",
        "occurrences": "occurrences",
    }
    joined_df = follow_back(
        graph, computers_df, "computer_node", edge, ["CompromiseEvent"], **projection
    )
    return joined_df.drop("child_type")


def follow_reverse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's incoming edge count and time range, by edge and source node type.

    An entity with no incoming edges has one row with 0 ``children``.
    """
    logs = read_logs(spark, folder)
    mentions = extract_entity_mentions(SECURITY, logs, SECURITY.entities)
    edge_counts_df = incoming_edges(SECURITY, logs, mentions)
    entities = {
        spec.name: distinct_entities(mentions, spec.keys) for spec in SECURITY.entities
    }
    key_columns = ("node_type", "user_name", "computer")
    join_key = struct(*key_columns).alias("entity")
    entity_keys_df = union_with_source_label(entities, "node_type").select(join_key)
    joined_df = entity_keys_df.join(
        edge_counts_df.select(join_key, "*").drop(*key_columns), "entity", "left"
    )
    return joined_df.select("entity.*", *joined_df.columns[1:]).fillna({"children": 0})


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree distribution per edge type, to size a load and identify supernodes.

    Returns the entity count, edge count and maximum degree for each power-of-two degree bucket.
    """
    logs = read_logs(spark, folder)
    mentions = extract_entity_mentions(
        SECURITY, logs, [spec for spec in SECURITY.entities if spec.edges]
    )
    degree_bucket = expr("shiftleft(1L, length(bin(children)) - 1) AS degree_from")
    return (
        incoming_edges(SECURITY, logs, mentions)
        .groupBy("node_type", "edge", "child_type", degree_bucket)
        .agg(
            F.count("*").alias("entities"),
            F.sum("children").alias("edges"),
            F.max("children").alias("max_degree"),
        )
    )


def triple_pattern_match(
    spark: SparkSession, folder: str, type_predicate: str = TYPE_PREDICATE
) -> DataFrame:
    """Query raw triples for the computers that compromised accounts are logged in to.

    Compromises are pre-aggregated per account before the join to computers, which avoids a cross
    product of events and logins for high-volume accounts.
    """
    is_edge = col("is_edge")
    predicate = col("predicate")
    is_compromise = (predicate == type_predicate) & (col("object") == "CompromiseEvent")
    edges = ["computerUser", "user", "computer"]
    triple_filter = when(is_edge, predicate.isin(edges)).otherwise(
        (predicate == "id") | is_compromise
    )
    filtered_df = read_archived_triples(
        spark, folder, [type_predicate, "id", *edges]
    ).where(triple_filter)
    triples = store(filtered_df.select("subject", "predicate", "object").distinct())

    def select_relation(name: str, subject_alias: str, object_alias: str) -> SizedFrame:
        return triples.where(predicate == name).select(
            **{subject_alias: "subject", object_alias: "object"}
        )

    events_df = select_relation(type_predicate, "bundle", "type").frame.withColumn(
        "events", lit(1)
    )
    pair_events_df = lookup(
        events_df, select_relation("computerUser", "bundle", "pair"), ["bundle"]
    )
    user_events_df = lookup(
        _merge_event_groups(pair_events_df, "pair").frame,
        select_relation("user", "pair", "user"),
        ["pair"],
    )
    user_pairs_df = lookup(
        select_relation("user", "pair", "user").frame,
        _merge_event_groups(user_events_df, "user"),
        ["user"],
    )
    logins_df = store(
        lookup(user_pairs_df, select_relation("computer", "pair", "host"), ["pair"])
    ).frame
    enriched_df = lookup(logins_df, select_relation("id", "host", "computer"), ["host"])
    enriched_df = lookup(
        enriched_df,
        select_relation("id", "user", "user_name"),
        ["user"],
        key_source=logins_df,
    )
    deduplicated_df = enriched_df.select(
        "user_name", "computer", "bundle", "events"
    ).distinct()
    return deduplicated_df.groupBy("user_name", "computer").agg(
        F.sum("events").alias("compromises")
    )


def _merge_event_groups(event_groups_df: DataFrame, node_column: str) -> Stored:
    """Merge event groups (``bundle``) that map only to the same node in ``node_column``.

    A group that maps to multiple nodes stays separate to avoid double counting when paths converge.
    """
    paths = store(event_groups_df.select("bundle", "events", node_column).distinct())
    multi_node_groups = paths.summed("bundle", ways=F.count("*")).where("ways > 1")
    group_key = when(
        col("ways").isNull(), concat(lit(node_column), node_column)
    ).otherwise(col("bundle"))
    grouped = lookup(paths.frame, multi_node_groups, ["bundle"], "left").groupBy(
        group_key.alias("bundle"), node_column
    )
    return store(grouped.agg(F.sum("events").alias("events")))


def _lookup_nodes(
    spark: SparkSession, folder: str, lookups: Sequence[Lookup], type_predicate: str
) -> DataFrame:
    predicates = [condition.predicate for condition in lookups]
    return find(
        open_graph(spark, folder, predicates, None, lookups, type_predicate), lookups
    )


def lookup_exact(
    spark: SparkSession,
    folder: str,
    lookups: Sequence[Lookup] = TEXT_LOOKUPS,
    type_predicate: str = TYPE_PREDICATE,
) -> DataFrame:
    """Find loaded nodes of any type with a string property that exactly matches a lookup value."""
    matches_df = _lookup_nodes(spark, folder, lookups, type_predicate)
    return matches_df.selectExpr(
        "predicate", "value AS wanted_value", "node AS subject", "node_type"
    )


def lookup_range(
    spark: SparkSession,
    folder: str,
    lookups: Sequence[Lookup] = NUMBER_LOOKUPS,
    type_predicate: str = TYPE_PREDICATE,
) -> DataFrame:
    """Find loaded nodes of any type with an integer property within a lookup range."""
    matches_df = _lookup_nodes(spark, folder, lookups, type_predicate)
    return matches_df.selectExpr(
        "predicate", "node AS subject", "node_type", "value AS amount"
    )


def lookup_hours(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: datetime = datetime(2024, 3, 10, 1, 30, tzinfo=UTC),
    stop: datetime = datetime(2024, 3, 10, 9, 15, tzinfo=UTC),
    epoch: datetime = datetime(2024, 3, 1, tzinfo=UTC),
    period_seconds: int = DAY,
) -> DataFrame:
    """Write all events partitioned by time period and return those in ``[start, stop)``.

    Log times are seconds since ``epoch``. Only partitions that overlap the range are read, and
    ``period_seconds`` affects performance but not the result.
    """
    output = output or new_scratch_path(spark, "events-by-time")
    logs = read_logs(spark, folder)
    events_by_type = {}
    for spec in SECURITY.events:
        events_df = logs[spec.source].dropna(subset=spec.required)
        events_df = events_df.distinct() if spec.collapse else events_df
        events_by_type[spec.name] = events_df.withColumnsRenamed(PARTY_COLUMN_ALIASES)
    write_time_store(
        union_with_source_label(events_by_type, "node_type"), output, period_seconds
    )
    matches_df = read_time_range(
        spark, output, seconds_since(epoch, start), seconds_since(epoch, stop)
    )
    return matches_df.select(
        "node_type",
        format_log_time("event_time", epoch).alias("time_utc"),
        *PARTY_COLUMNS,
    )
