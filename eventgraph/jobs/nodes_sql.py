"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.nodes`.

Events may have any distinct ``node_id``; the ones given here are just one possible choice.
"""

ENTITIES = """
mentions AS (
    SELECT event_time, src_user AS user_name, src_computer AS computer FROM auth_log
    UNION ALL SELECT event_time, dst_user, dst_computer FROM auth_log
    UNION ALL SELECT event_time, user_name, computer FROM proc_log
    UNION ALL SELECT event_time, user_name, src_computer FROM redteam_log),
computer_mentions AS (
    SELECT event_time, computer FROM mentions
    UNION ALL SELECT event_time, dst_computer FROM redteam_log
    UNION ALL SELECT event_time, unnest([src_computer, dst_computer]) FROM flow_log
    UNION ALL SELECT event_time, unnest([src_computer, resolved_computer]) FROM dns_log),
users AS (
    SELECT row_number() OVER (ORDER BY user_name) AS node_id, user_name,
           CASE WHEN cut > 0 THEN left(user_name, cut - 1) END AS login,
           CASE WHEN cut > 0 THEN substr(user_name, cut + 1) END AS domain
    FROM (SELECT DISTINCT user_name, strpos(user_name, '@') AS cut FROM mentions)
    WHERE user_name IS NOT NULL),
computers AS (
    SELECT row_number() OVER (ORDER BY computer) AS node_id, computer
    FROM (SELECT DISTINCT computer FROM computer_mentions WHERE computer IS NOT NULL)),
pairs AS (
    SELECT row_number() OVER (ORDER BY user_name, computer) AS node_id, user_name, computer,
           users.node_id AS user_id, computers.node_id AS computer_id
    FROM (SELECT DISTINCT user_name, computer FROM mentions)
    JOIN users USING (user_name) JOIN computers USING (computer)),
entities AS (
    SELECT 'User' AS node_type, node_id, user_name, NULL AS computer FROM users
    UNION ALL SELECT 'Computer', node_id, NULL, computer FROM computers
    UNION ALL SELECT 'ComputerUser', node_id, user_name, computer FROM pairs)"""

PROCESS_RUNS = """
process_runs AS (
    SELECT user_name, computer, process_name,
           CASE WHEN event_type = 'Start' THEN event_time END AS start_time,
           CASE WHEN event_type = 'End' THEN event_time
                WHEN lead(event_type) OVER w = 'End' THEN lead(event_time) OVER w END AS end_time
    FROM (SELECT DISTINCT * FROM proc_log
          WHERE COLUMNS(*) IS NOT NULL AND event_type IN ('Start', 'End'))
    WINDOW w AS (PARTITION BY user_name, computer, process_name
                 ORDER BY event_time, event_type DESC)
    QUALIFY event_type = 'Start' OR lag(event_type) OVER w IS DISTINCT FROM 'Start')"""

_RESOLVED_EVENT_QUERIES = {
    "auth": """
        SELECT s.node_id AS src_computer_user_id, d.node_id AS dst_computer_user_id, auth_type,
               logon_type, auth_orientation, outcome, event_time
        FROM auth_log JOIN pairs s ON s.user_name = src_user AND s.computer = src_computer
                      JOIN pairs d ON d.user_name = dst_user AND d.computer = dst_computer
        WHERE event_time IS NOT NULL""",
    "proc": """
        SELECT node_id AS computer_user_id, process_name, event_type, event_time
        FROM proc_log JOIN pairs USING (user_name, computer) WHERE event_time IS NOT NULL""",
    "flow": """
        SELECT s.node_id AS src_computer_id, d.node_id AS dst_computer_id, src_port, dst_port,
               protocol, packets, bytes, event_time AS start_time,
               event_time + duration AS end_time, duration
        FROM flow_log JOIN computers s ON s.computer = src_computer
                      JOIN computers d ON d.computer = dst_computer
        WHERE event_time + duration IS NOT NULL""",
    "dns": """
        SELECT s.node_id AS src_computer_id, d.node_id AS resolved_computer_id, event_time
        FROM dns_log JOIN computers s ON s.computer = src_computer
                     JOIN computers d ON d.computer = resolved_computer
        WHERE event_time IS NOT NULL""",
    "red": """
        SELECT s.node_id AS computer_user_id, d.node_id AS dst_computer_id, event_time
        FROM redteam_log r JOIN pairs s ON s.user_name = r.user_name AND s.computer = src_computer
                           JOIN computers d ON d.computer = dst_computer
        WHERE event_time IS NOT NULL""",
}


def build_graph_ctes(collapsed: tuple[str, ...] = ("flow", "red")) -> str:
    """Build the CTEs for the entities and for each ``<prefix>_nodes`` event table."""
    ctes = [ENTITIES, PROCESS_RUNS]
    for prefix, events_sql in _RESOLVED_EVENT_QUERIES.items():
        occurrences_sql = (
            f"SELECT *, nullif(count(*), 1) AS occurrences FROM ({events_sql}) GROUP BY ALL"
            if prefix in collapsed
            else f"SELECT *, NULL::BIGINT AS occurrences FROM ({events_sql})"
        )
        nodes_sql = (
            f"SELECT row_number() OVER () AS node_id, * FROM ({occurrences_sql})"
        )
        ctes.append(f"{prefix}_nodes AS ({nodes_sql})")
    ctes.append("""
        pdur_nodes AS (
            SELECT row_number() OVER () AS node_id, pairs.node_id AS computer_user_id, process_name,
                   start_time, end_time, end_time - start_time AS duration
            FROM process_runs JOIN pairs USING (user_name, computer))""")
    return ",\n".join(ctes)


GRAPH = build_graph_ctes()

EVENT_EDGES = """
event_edges (child_type, start_time, end_time, edge, node_type, node_id) AS (
    SELECT 'AuthEvent', event_time, event_time,
           unnest(['sourceComputerUser', 'destinationComputerUser']), 'ComputerUser',
           unnest([src_computer_user_id, dst_computer_user_id]) FROM auth_nodes
    UNION ALL
    SELECT 'ProcessEvent', event_time, event_time, 'computerUser', 'ComputerUser', computer_user_id
    FROM proc_nodes
    UNION ALL
    SELECT 'FlowDuration', start_time, end_time, unnest(['sourceComputer', 'destinationComputer']),
           'Computer', unnest([src_computer_id, dst_computer_id]) FROM flow_nodes
    UNION ALL
    SELECT 'DnsEvent', event_time, event_time, unnest(['sourceComputer', 'resolvedComputer']),
           'Computer', unnest([src_computer_id, resolved_computer_id]) FROM dns_nodes
    UNION ALL
    SELECT 'CompromiseEvent', event_time, event_time,
           unnest(['computerUser', 'destinationComputer']), unnest(['ComputerUser', 'Computer']),
           unnest([computer_user_id, dst_computer_id]) FROM red_nodes)"""

USERS = f"WITH {ENTITIES} FROM users"
COMPUTERS = f"WITH {ENTITIES} FROM computers"
COMPUTER_USERS = f"WITH {ENTITIES} FROM pairs"
AUTH_EVENTS = f"WITH {GRAPH} FROM auth_nodes"
PROCESS_EVENTS = f"WITH {GRAPH} FROM proc_nodes"
DNS_EVENTS = f"WITH {GRAPH} FROM dns_nodes"
COMPROMISE_EVENTS = f"WITH {GRAPH} FROM red_nodes"
FLOW_DURATIONS = f"WITH {GRAPH} FROM flow_nodes"
PROCESS_DURATIONS = f"WITH {GRAPH} FROM pdur_nodes"

GRAPH_STATISTICS = f"""
WITH {GRAPH},
sizes (node_type, source_rows, properties, edges, nodes, triples) AS (
    SELECT 'User', NULL, 3, 0, count(*), 2 * count(*) + 2 * count(login) FROM users
    UNION ALL SELECT 'Computer', NULL, 1, 0, count(*), 2 * count(*) FROM computers
    UNION ALL SELECT 'ComputerUser', NULL, 0, 2, count(*), 3 * count(*) FROM pairs
    UNION ALL SELECT 'AuthEvent', (SELECT count(*) FROM auth_log), 6, 2, count(*),
        4 * count(*) + count(auth_type) + count(logon_type) + count(auth_orientation)
        + count(outcome) FROM auth_nodes
    UNION ALL SELECT 'ProcessEvent', (SELECT count(*) FROM proc_log), 4, 1, count(*),
        3 * count(*) + count(process_name) + count(event_type) FROM proc_nodes
    UNION ALL SELECT 'FlowDuration', (SELECT count(*) FROM flow_log), 9, 2, count(*),
        6 * count(*) + count(src_port) + count(dst_port) + count(protocol) + count(packets)
        + count(bytes) + count(occurrences) FROM flow_nodes
    UNION ALL SELECT 'DnsEvent', (SELECT count(*) FROM dns_log), 2, 2, count(*), 4 * count(*)
        FROM dns_nodes
    UNION ALL SELECT 'CompromiseEvent', (SELECT count(*) FROM redteam_log), 2, 2, count(*),
        4 * count(*) + count(occurrences) FROM red_nodes)
SELECT coalesce(node_type, 'Total') AS node_type, sum(source_rows)::BIGINT AS source_rows,
       sum(properties)::BIGINT AS properties, sum(edges)::BIGINT AS edges,
       sum(nodes)::BIGINT AS nodes, sum(triples)::BIGINT AS triples
FROM sizes GROUP BY ROLLUP (sizes.node_type)"""

REPRODUCIBLE_EVENT_IDS = """
SELECT row_number() OVER (ORDER BY event_time, src_user, src_computer, dst_user, dst_computer,
                          auth_type NULLS FIRST, logon_type NULLS FIRST,
                          auth_orientation NULLS FIRST, outcome NULLS FIRST) AS node_id,
       event_time, src_user, src_computer, dst_user, dst_computer, auth_type, logon_type,
       auth_orientation, outcome
FROM auth_log
WHERE event_time || src_user || dst_user || src_computer || dst_computer IS NOT NULL"""


def _missing_columns_sql(*columns: str) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in columns
    )
    return f"concat_ws(',', {null_checks})"


REJECTED_ROWS = f"""
FROM (
    SELECT 'auth' AS log_name,
           {_missing_columns_sql("event_time", "src_user", "dst_user", "src_computer", "dst_computer")}
               AS missing_columns,
           event_time, src_user, dst_user, src_computer, dst_computer FROM auth_log
    UNION ALL SELECT 'proc', {_missing_columns_sql("event_time", "user_name", "computer")},
           event_time, user_name, NULL, computer, NULL FROM proc_log
    UNION ALL SELECT 'flows', {_missing_columns_sql("event_time", "duration", "src_computer", "dst_computer")},
           event_time, NULL, NULL, src_computer, dst_computer FROM flow_log
    UNION ALL SELECT 'dns', {_missing_columns_sql("event_time", "src_computer", "resolved_computer")},
           event_time, NULL, NULL, src_computer, resolved_computer FROM dns_log
    UNION ALL SELECT 'redteam',
           {_missing_columns_sql("event_time", "user_name", "src_computer", "dst_computer")},
           event_time, user_name, NULL, src_computer, dst_computer FROM redteam_log)
WHERE missing_columns <> ''"""

INCREMENTAL_GRAPH_UPDATE = f"""
WITH {ENTITIES},
seen AS (
    SELECT 'User' AS node_type, user_name, NULL AS computer, event_time FROM mentions
    WHERE user_name IS NOT NULL
    UNION ALL SELECT 'Computer', NULL, computer, event_time FROM computer_mentions
    WHERE computer IS NOT NULL
    UNION ALL SELECT 'ComputerUser', user_name, computer, event_time FROM mentions
    WHERE user_name || computer IS NOT NULL)
SELECT node_type,
       row_number() OVER (PARTITION BY node_type ORDER BY added_in_run, user_name, computer)
           AS node_id,
       user_name, computer, added_in_run
FROM (SELECT node_type, user_name, computer, min(if(event_time >= 1814400, 2, 1)) AS added_in_run
      FROM seen GROUP BY ALL)"""
