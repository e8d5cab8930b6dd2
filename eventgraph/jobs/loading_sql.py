"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.loading`."""

_TRIPLE_LINE_PATTERN = (
    r"(_:[A-Za-z0-9]+) <([^ <>]+)> "
    r'(?:(_:[A-Za-z0-9]+)|"((?:[^"\\]|\\["\\nrt])*)"(?:\^\^<([^ <>]+)>)?) \.'
)

TRIPLES = rf"""
lines AS (
    SELECT line_id, m.s AS subject, m.p AS predicate,
           if(m.node <> '', m.node, array_to_string(list_transform(string_split(m.text, '\\'),
              lambda t: replace(replace(replace(replace(t, '\"', '"'), '\n', chr(10)),
                                        '\r', chr(13)), '\t', chr(9))), '\')) AS object,
           m.node <> '' AS is_edge, nullif(m.tag, '') AS datatype
    FROM (SELECT line_id,
                 regexp_extract(line_text, '^{_TRIPLE_LINE_PATTERN}$', ['s', 'p', 'node', 'text', 'tag']) AS m
          FROM rdf_lines WHERE regexp_full_match(line_text, '{_TRIPLE_LINE_PATTERN}'))),
triples AS (
    SELECT DISTINCT subject, predicate, object, is_edge,
           CASE WHEN NOT is_edge AND regexp_full_match(object, '[+-]?[0-9]+')
                THEN try_cast(object AS BIGINT) END AS number
    FROM lines)"""

_MATCHES_VALUE_TYPE = """
CASE value_type WHEN 'uid' THEN is_edge WHEN 'string' THEN NOT is_edge
                ELSE number IS NOT NULL END"""

_TYPED_CTES = """
typed AS (
    SELECT subject, object AS node_type,
           object IN (SELECT unnest(node_types) FROM graph_schema) AS known
    FROM triples WHERE predicate = 'node.type' AND NOT is_edge)"""

_TEXT_COLUMNS = {
    "id": "id",
    "login": "login",
    "domain": "domain",
    "user": "user_node",
    "computer": "computer_node",
    "computerUser": "computer_user_node",
    "sourceComputerUser": "source_computer_user_node",
    "destinationComputerUser": "destination_computer_user_node",
    "sourceComputer": "source_computer_node",
    "destinationComputer": "destination_computer_node",
    "resolvedComputer": "resolved_computer_node",
    "authType": "auth_type",
    "logonType": "logon_type",
    "authOrientation": "auth_orientation",
    "outcome": "outcome",
    "processName": "process_name",
    "eventType": "event_type",
}
_NUMBER_COLUMNS = {
    "sourcePort": "source_port",
    "destinationPort": "destination_port",
    "protocol": "protocol",
    "packets": "packets",
    "bytes": "bytes",
    "time": "event_time",
    "start": "start_time",
    "end": "end_time",
    "duration": "duration",
    "occurrences": "occurrences",
}


def _pivot_max_sql(value_col: str, columns: dict[str, str]) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (predicate = '{p}') AS {c}"
        for p, c in columns.items()
    )


LOADED = f"""
{TRIPLES}, {_TYPED_CTES},
subjects AS (SELECT subject, max(node_type) AS node_type FROM typed WHERE known GROUP BY ALL),
accepted AS (
    SELECT subject, predicate, object, number
    FROM triples JOIN subjects USING (subject) JOIN graph_schema ON predicate = predicate_name
    WHERE list_contains(node_types, node_type) AND {_MATCHES_VALUE_TYPE}),
loaded AS (
    SELECT subject, node_type, {_pivot_max_sql("object", _TEXT_COLUMNS)},
           {_pivot_max_sql("number", _NUMBER_COLUMNS)}
    FROM subjects LEFT JOIN accepted USING (subject) GROUP BY subject, node_type)"""

RDF_BULK_LOAD = f"WITH {LOADED} FROM loaded"

NODES_OF_TYPE = f"""
WITH {LOADED}
SELECT subject, bytes, destination_computer_node, destination_port, duration, end_time, occurrences,
       packets, protocol, source_computer_node, source_port, start_time
FROM loaded WHERE node_type = 'FlowDuration'"""

RDF_SCAN = f"""
WITH {TRIPLES}
SELECT * EXCLUDE (line_id) FROM lines
UNION ALL BY NAME
SELECT line_text AS bad_line FROM rdf_lines ANTI JOIN lines USING (line_id)
WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, '#')"""

VALIDATE_TRIPLES = f"""
WITH {TRIPLES}, {_TYPED_CTES}
SELECT subject, predicate, 'undeclared_predicate' AS problem FROM triples
WHERE predicate <> 'node.type' AND predicate NOT IN (SELECT predicate_name FROM graph_schema)
UNION SELECT subject, predicate, 'wrong_value_type'
FROM triples JOIN graph_schema ON predicate = predicate_name WHERE NOT ({_MATCHES_VALUE_TYPE})
UNION SELECT subject, predicate, 'wrong_value_type' FROM triples
WHERE predicate = 'node.type' AND is_edge
UNION SELECT subject, predicate, 'repeated_predicate' FROM triples GROUP BY ALL HAVING count(*) > 1
UNION SELECT subject, predicate, 'dangling_edge' FROM triples
WHERE is_edge AND object NOT IN (SELECT subject FROM triples)
UNION SELECT subject, 'node.type', 'missing_type' FROM triples ANTI JOIN typed USING (subject)
UNION SELECT subject, 'node.type', 'unknown_type' FROM typed WHERE NOT known
UNION SELECT subject, predicate, 'misplaced_predicate'
FROM triples JOIN typed USING (subject) JOIN graph_schema ON predicate = predicate_name
WHERE known GROUP BY ALL HAVING NOT bool_or(list_contains(node_types, node_type))"""

_INFERRED_VALUE_TYPE = r"""
CASE WHEN is_edge THEN 'uid'
     WHEN datatype SIMILAR TO '.*[#:](double|float|decimal)' THEN 'float'
     WHEN datatype SIMILAR TO '.*[#:]date(Time)?' THEN 'dateTime'
     WHEN datatype SIMILAR TO '.*[#:]string' THEN 'string'
     WHEN object SIMILAR TO '[+-]?\d+' AND try_cast(object AS BIGINT) IS NOT NULL THEN 'int'
     WHEN object SIMILAR TO '[+-]?(\d+\.\d*|\.\d+)([eE][+-]?\d+)?' THEN 'float'
     WHEN object SIMILAR TO '\d{4}-\d\d-\d\d(T[0-9:.]+(Z|[+-][0-9:]+)?)?' THEN 'dateTime'
     ELSE 'string' END"""

INFERRED_GRAPH_SCHEMA = f"""
WITH {TRIPLES},
types AS (
    SELECT *, count(*) OVER (PARTITION BY node_type) AS of_type
    FROM (SELECT subject, max(object) AS node_type FROM triples
          WHERE predicate = 'node.type' AND NOT is_edge GROUP BY subject)),
facts AS (
    SELECT subject, predicate, list(DISTINCT {_INFERRED_VALUE_TYPE}) AS kinds
    FROM lines WHERE predicate <> 'node.type' GROUP BY ALL)
SELECT node_type, predicate, count(*) AS nodes, count(*) / min(of_type) AS coverage, value_type,
       count(*) FILTER (kinds <> [value_type]) AS exceptions
FROM (SELECT *, unnest(['uid', 'string', 'int', 'float', 'dateTime']) AS value_type
      FROM facts JOIN types USING (subject))
GROUP BY node_type, predicate, value_type
QUALIFY row_number() OVER (PARTITION BY node_type, predicate
    ORDER BY count(*) FILTER (list_contains(kinds, value_type)) DESC, value_type DESC) = 1"""

GRAPH_EDGE_LIST = f"""
WITH {TRIPLES},
vertices AS (
    SELECT label, row_number() OVER (ORDER BY label) AS id
    FROM (SELECT subject AS label FROM triples UNION SELECT object FROM triples WHERE is_edge))
SELECT s.id AS src_id, predicate, d.id AS dst_id
FROM triples JOIN vertices s ON s.label = subject JOIN vertices d ON d.label = object
WHERE is_edge"""

GRAPH_ROUND_TRIP = """
SELECT src_user, src_computer, dst_user, dst_computer, count(*) AS events,
       count(*) FILTER (outcome = 'Fail') AS failures,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM auth_log WHERE event_time || src_user || dst_user || src_computer || dst_computer IS NOT NULL
GROUP BY ALL"""
