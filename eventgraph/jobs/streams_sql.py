"""DuckDB SQL for the final tables of the jobs in :mod:`eventgraph.jobs.streams`."""

from eventgraph.jobs.loading_sql import TRIPLES
from eventgraph.jobs.logons_sql import REMOTE_LOGONS
from eventgraph.jobs.nodes_sql import ENTITIES
from eventgraph.jobs.staging_sql import SPLIT_LINES, parse_log_sql
from eventgraph.sources.logs import LOGS

_VALIDATED_LINES = " UNION ALL ".join(
    f"""SELECT file_name, delivery, event_time, {" || ".join(log.required)} IS NOT NULL AS usable
        FROM ({parse_log_sql(log, "file_name", "delivery")})"""
    for log in LOGS
)

STREAM_LOG_INGEST = f"""
WITH {SPLIT_LINES}
SELECT file_name, delivery, count(*) FILTER (usable) AS accepted,
       count(*) FILTER (NOT usable) AS rejected, min(event_time) FILTER (usable) AS first_time,
       max(event_time) FILTER (usable) AS last_time
FROM ({_VALIDATED_LINES}) GROUP BY ALL"""

# The blank node labels and IDs in the next two queries are one of many valid assignments.
STREAM_RDF_EXPORT = """
SELECT '_:dns' || row_number() OVER () AS subject, event_time,
       '_:comp' || hex(src_computer) AS src_node,
       '_:comp' || hex(resolved_computer) AS resolved_node, src_computer, resolved_computer
FROM dns_log WHERE COLUMNS(*) IS NOT NULL"""

STREAM_ENTITY_REGISTRY = f"""
WITH {ENTITIES}
SELECT node_id, user_name, computer, count(*) AS mentions, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM mentions JOIN pairs USING (user_name, computer) GROUP BY ALL"""

STREAM_COLLAPSE_FLOWS = """
SELECT src_computer, dst_computer, src_port, dst_port, protocol, packets, bytes,
       event_time AS start_time, event_time + duration AS end_time, duration,
       nullif(count(*), 1) AS occurrences
FROM flow_log WHERE event_time || src_computer || duration || dst_computer IS NOT NULL
GROUP BY ALL"""

STREAM_RDF_UPSERT = f"""
WITH {TRIPLES}
SELECT subject, predicate, object, is_edge, line_id FROM lines
QUALIFY line_id = max(line_id) OVER (PARTITION BY subject, predicate)"""

STREAM_FAILURE_WINDOWS = """
SELECT dst_computer, window_start, count(*) AS attempts,
       count(*) FILTER (outcome = 'Fail') AS failures,
       count(DISTINCT src_user) FILTER (outcome = 'Fail') AS failing_users
FROM (SELECT *, floor(event_time / 300)::BIGINT * 300 - unnest([0, 300]) AS window_start
      FROM auth_log WHERE event_time || dst_computer IS NOT NULL)
GROUP BY ALL HAVING failures >= 5"""

STREAM_USER_SESSIONS = """
WITH activity AS (
    FROM (SELECT src_user AS user_name, event_time, true AS is_auth FROM auth_log
          UNION ALL SELECT user_name, event_time, false FROM proc_log)
    WHERE COLUMNS(*) IS NOT NULL),
flagged AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) > 1800
        AS after_pause
    FROM activity)
SELECT user_name, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) FILTER (is_auth) AS auth_rows, count(*) FILTER (NOT is_auth) AS proc_rows
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY event_time)
          AS spell
      FROM flagged)
GROUP BY user_name, spell"""

STREAM_OPEN_PROCESSES = """
SELECT user_name, computer, process_name,
       max(event_time) FILTER (event_type = 'Start') AS start_time,
       max(event_time) FILTER (event_type = 'End') AS previous_end_time
FROM proc_log WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
HAVING start_time > previous_end_time OR (start_time IS NOT NULL AND previous_end_time IS NULL)"""

STREAM_DNS_FLOW_MATCH = """
SELECT DISTINCT f.src_computer, f.dst_computer, f.event_time AS flow_time,
       d.event_time AS lookup_time
FROM flow_log f LEFT JOIN dns_log d
    ON d.src_computer = f.src_computer AND d.resolved_computer = f.dst_computer
   AND d.event_time BETWEEN f.event_time - 300 AND f.event_time
WHERE f.event_time || f.src_computer || f.dst_computer IS NOT NULL"""

STREAM_COMPROMISE_ALERTS = f"""
WITH {REMOTE_LOGONS}
SELECT a.event_time, a.src_user, a.src_computer, a.dst_computer, r.event_time AS compromise_time,
       r.user_name AS compromise_user
FROM remote a JOIN (FROM redteam_log WHERE COLUMNS(*) IS NOT NULL) r
    ON r.dst_computer = a.src_computer AND a.event_time - r.event_time BETWEEN 0 AND 86400
WHERE a.src_user IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.event_time, a.src_user, a.src_computer, a.dst_computer
                           ORDER BY compromise_time DESC, compromise_user) = 1"""

STREAM_GRAPH_EXPORT = f"""
WITH {ENTITIES},
nodes AS (
    SELECT 'User' AS node_type, user_name AS src_user, login, domain FROM users
    UNION ALL BY NAME SELECT 'Computer' AS node_type, computer AS src_computer FROM computers
    UNION ALL BY NAME
    SELECT 'ComputerUser' AS node_type, user_name AS src_user, computer AS src_computer FROM pairs
    UNION ALL BY NAME
    SELECT 'AuthEvent' AS node_type, * FROM auth_log
    WHERE event_time || src_user || dst_user || src_computer || dst_computer IS NOT NULL
    UNION ALL BY NAME
    SELECT 'ProcessEvent' AS node_type, * RENAME (user_name AS src_user, computer AS src_computer)
    FROM proc_log WHERE event_time || user_name || computer IS NOT NULL
    UNION ALL BY NAME
    SELECT 'FlowDuration' AS node_type, *, event_time + duration AS end_time,
           nullif(count(*), 1) AS occurrences
    FROM flow_log WHERE event_time || src_computer || duration || dst_computer IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'DnsEvent' AS node_type, * RENAME (resolved_computer AS dst_computer)
    FROM dns_log WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'CompromiseEvent' AS node_type, * RENAME (user_name AS src_user),
           nullif(count(*), 1) AS occurrences
    FROM redteam_log WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT node_type, '_:n' || row_number() OVER () AS subject, src_user, dst_user, src_computer,
       dst_computer, login, domain, event_time, end_time, duration, auth_type, logon_type,
       auth_orientation, outcome, process_name, event_type, src_port, dst_port, protocol, packets,
       bytes, occurrences
FROM nodes"""
