"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.exports`.

The numbers in the labels of events are just one possible choice.
"""

from eventgraph.jobs.nodes_sql import EVENT_EDGES, GRAPH, build_graph_ctes
from eventgraph.jobs.staging_sql import SPLIT_LINES, parse_log_sql
from eventgraph.sources.logs import LOGS


def _quoted_literal_sql(expr: str) -> str:
    return rf"""'"' || (({expr})::VARCHAR).replace('\', '\\').replace('"', '\"')
        .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t') || '"'"""


def _triples_sql(
    node_type: str, folder: str, prefix: str, table: str, **objects: str
) -> str:
    """Build the SQL for a node table's triples. Objects starting with a label prefix are edges."""
    objects = {"node.type": f"'{node_type}'", **objects}
    terms = [
        expr if expr.startswith("'_:") else _quoted_literal_sql(expr)
        for expr in objects.values()
    ]
    return f"""
        FROM (SELECT '{node_type}' AS node_type, '{folder}.rdf' AS folder,
                     '_:{prefix}' || node_id AS subject,
                     unnest({[f"<{name}>" for name in objects]}) AS predicate,
                     unnest([{", ".join(terms)}]) AS object
              FROM {table}) WHERE object IS NOT NULL"""


def _user_triples_sql(table: str) -> str:
    return _triples_sql(
        "User", "users", "user", table, id="user_name", login="login", domain="domain"
    )


_EVENT_PREDICATES = {"time": "event_time", "occurrences": "occurrences"}
_INTERVAL_PREDICATES = {
    "start": "start_time",
    "end": "end_time",
    "duration": "duration",
}
_COMPUTER_USER_EDGE = {"computerUser": "'_:cu' || computer_user_id"}
_SRC_COMPUTER_EDGE = {"sourceComputer": "'_:comp' || src_computer_id"}
_DST_COMPUTER_EDGE = {"destinationComputer": "'_:comp' || dst_computer_id"}
_PAIR_EDGES = {"user": "'_:user' || user_id", "computer": "'_:comp' || computer_id"}
_AUTH_PREDICATES = {
    "sourceComputerUser": "'_:cu' || src_computer_user_id",
    "destinationComputerUser": "'_:cu' || dst_computer_user_id",
    "authType": "auth_type",
    "logonType": "logon_type",
    "authOrientation": "auth_orientation",
    "outcome": "outcome",
}
_PROCESS_PREDICATES = {**_COMPUTER_USER_EDGE, "processName": "process_name"}
_DNS_PREDICATES = {
    **_SRC_COMPUTER_EDGE,
    "resolvedComputer": "'_:comp' || resolved_computer_id",
}
_FLOW_PREDICATES = {
    "sourcePort": "src_port",
    "destinationPort": "dst_port",
    "protocol": "protocol",
    "packets": "packets",
    "bytes": "bytes",
    "occurrences": "occurrences",
}
_OTHER_TRIPLES = " UNION ALL ".join(
    [
        _triples_sql("Computer", "computers", "comp", "computers", id="computer"),
        _triples_sql("ComputerUser", "computerUsers", "cu", "pairs", **_PAIR_EDGES),
        _triples_sql(
            "AuthEvent",
            "auth-events",
            "auth",
            "auth_nodes",
            **_AUTH_PREDICATES,
            **_EVENT_PREDICATES,
        ),
        _triples_sql(
            "ProcessEvent",
            "proc-events",
            "proc",
            "proc_nodes",
            **_PROCESS_PREDICATES,
            **_EVENT_PREDICATES,
            eventType="event_type",
        ),
        _triples_sql(
            "DnsEvent",
            "dns-events",
            "dns",
            "dns_nodes",
            **_DNS_PREDICATES,
            **_EVENT_PREDICATES,
        ),
        _triples_sql(
            "CompromiseEvent",
            "compromise-events",
            "red",
            "red_nodes",
            **_COMPUTER_USER_EDGE,
            **_DST_COMPUTER_EDGE,
            **_EVENT_PREDICATES,
        ),
        _triples_sql(
            "FlowDuration",
            "flow-durations",
            "flow",
            "flow_nodes",
            **_SRC_COMPUTER_EDGE,
            **_DST_COMPUTER_EDGE,
            **_FLOW_PREDICATES,
            **_INTERVAL_PREDICATES,
        ),
    ]
)
_TRIPLES = (
    f"{GRAPH}, triples AS ({_user_triples_sql('users')} UNION ALL {_OTHER_TRIPLES})"
)
_PREDICATE_COUNTS = """
SELECT folder, predicate, count(*) AS triples, count(DISTINCT object) AS distinct_objects
FROM triples GROUP BY ALL"""


def _select_triples_sql(*node_types: str, label: str = "") -> str:
    type_filter = f"node_type IN {list(node_types)}"
    return f"WITH {_TRIPLES} SELECT {label} subject, predicate, object FROM triples WHERE {type_filter}"


GRAPH_EXPORT = f"WITH {_TRIPLES} SELECT folder, subject, predicate, object FROM triples"
ENTITY_TRIPLES = _select_triples_sql("User", "Computer", "ComputerUser")
USER_TRIPLES = _select_triples_sql("User")
COMPUTER_TRIPLES = _select_triples_sql("Computer")
COMPUTER_USER_TRIPLES = _select_triples_sql("ComputerUser")
AUTH_TRIPLES = _select_triples_sql("AuthEvent")
PROCESS_TRIPLES = _select_triples_sql("ProcessEvent")
DNS_TRIPLES = _select_triples_sql("DnsEvent")
COMPROMISE_TRIPLES = _select_triples_sql("CompromiseEvent")
FLOW_TRIPLES = _select_triples_sql("FlowDuration")
EVENT_TRIPLES = _select_triples_sql(
    "AuthEvent", "ProcessEvent", "DnsEvent", "CompromiseEvent", label="node_type,"
)

SINGLE_FOLDER_EXPORT = f"""
SELECT concat_ws(' ', subject, predicate, object, '.') AS line_text FROM ({ENTITY_TRIPLES})"""

GRAPH_EXPORT_FROM_TEXT = f"""
WITH {SPLIT_LINES}, {", ".join(f"{log.table} AS ({parse_log_sql(log)})" for log in LOGS)}, {_TRIPLES}
{_PREDICATE_COUNTS}"""

GRAPH_EXPORT_CUSTOM = rf"""
WITH {build_graph_ctes(collapsed=("auth", "proc", "dns"))},
resplit AS (
    SELECT node_id, user_name, nullif(strpos(replace(user_name, '\', '@'), '@'), 0) AS cut,
           left(user_name, cut - 1) AS login, substr(user_name, cut + 1) AS domain
    FROM users),
triples AS (
    {_user_triples_sql("resplit")} UNION ALL {_OTHER_TRIPLES} UNION ALL
    {_triples_sql("ProcessDuration", "proc-durations", "pdur", "pdur_nodes", **_PROCESS_PREDICATES, **_INTERVAL_PREDICATES)})
{_PREDICATE_COUNTS}"""

TYPED_TRIPLES = f"""
WITH {_TRIPLES}
SELECT node_type, subject, predicate, concat(object, '^^<http://www.w3.org/2001/XMLSchema#' ||
    CASE WHEN predicate = '<node.type>' OR starts_with(object, '_:') THEN NULL
         WHEN predicate = '<bytes>' THEN 'long'
         WHEN predicate IN ('<time>', '<start>', '<end>', '<duration>', '<occurrences>',
                            '<sourcePort>', '<destinationPort>', '<packets>', '<protocol>')
         THEN 'integer' ELSE 'string' END || '>') AS object
FROM triples"""

DATETIME_TRIPLES = f"""
WITH {_TRIPLES}
SELECT node_type, subject, predicate, if(predicate = '<duration>', object,
    strftime(make_timestamp(trim(object, '"')::BIGINT * 1000000), '"%Y-%m-%dT%H:%M:%SZ"')) AS object
FROM triples WHERE predicate IN ('<time>', '<start>', '<end>', '<duration>')"""

GRAPH_SNAPSHOT = f"""
WITH {GRAPH}, {EVENT_EDGES},
direct AS (
    SELECT node_type, node_id FROM event_edges WHERE start_time <= 1209599 AND end_time >= 604800),
hits AS (
    FROM direct
    UNION ALL SELECT unnest(['User', 'Computer']), unnest([user_id, computer_id]) FROM pairs
    WHERE node_id IN (SELECT node_id FROM direct WHERE node_type = 'ComputerUser'))
SELECT node_type, node_id, user_name, computer, count(*) AS incoming_edges
FROM entities JOIN hits USING (node_type, node_id) GROUP BY ALL"""


def _two_decimals_sql(column: str) -> str:
    return f"try_cast({column}::VARCHAR AS DECIMAL(38, 2))::VARCHAR"


TABLE_TO_TRIPLES = f"""
FROM (
    SELECT '_:nation' || n_nationkey AS subject, unnest(['node.type', 'name']) AS predicate,
           unnest(['Nation', n_name]) AS object, false AS is_edge,
           unnest([NULL, 'string']) AS datatype
    FROM nation
    UNION ALL
    SELECT '_:customer' || c_custkey, unnest(['node.type', 'name', 'segment', 'balance', 'nation']),
           unnest(['Customer', c_name, c_mktsegment, {_two_decimals_sql("c_acctbal")},
                   '_:nation' || c_nationkey]),
           unnest([false, false, false, false, true]),
           unnest([NULL, 'string', 'string', 'double', NULL])
    FROM customer
    UNION ALL
    SELECT '_:order' || o_orderkey,
           unnest(['node.type', 'status', 'priority', 'total', 'date', 'customer']),
           unnest(['Order', o_orderstatus, o_orderpriority, {_two_decimals_sql("o_totalprice")},
                   o_orderdate::DATE::VARCHAR, '_:customer' || o_custkey]),
           unnest([false, false, false, false, false, true]),
           unnest([NULL, 'string', 'string', 'double', 'date', NULL])
    FROM orders)
WHERE object IS NOT NULL"""

LITERAL_ROUND_TRIP = f"""
SELECT subject, {_quoted_literal_sql("text")} AS literal, text AS restored_text
FROM (SELECT '_:doc' || doc_id AS subject, text FROM documents
      UNION ALL SELECT '_:page' || page_id, html FROM pages)
WHERE text IS NOT NULL"""
