"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.exchange`."""

from eventgraph.jobs.loading_sql import LOADED
from eventgraph.jobs.nodes_sql import EVENT_EDGES, GRAPH
from eventgraph.jobs.staging_sql import SPLIT_LINES, parse_log_sql
from eventgraph.sources.logs import LOGS

_NAMES = """
people AS (SELECT subject, id FROM loaded WHERE node_type = 'User'),
hosts AS (SELECT subject, id FROM loaded WHERE node_type = 'Computer'),
logins AS (
    SELECT p.subject, u.id AS user_name, c.id AS computer
    FROM loaded p LEFT JOIN people u ON u.subject = p.user_node
                  LEFT JOIN hosts c ON c.subject = p.computer_node
    WHERE p.node_type = 'ComputerUser')"""

_ENTITIES_OF_LOGS = f"""
{GRAPH}, {EVENT_EDGES}
SELECT node_type, user_name, computer, count(edge) AS from_events
FROM entities LEFT JOIN event_edges USING (node_type, node_id) GROUP BY ALL"""

_TEXT_LOGS = ", ".join(f"{log.table} AS ({parse_log_sql(log)})" for log in LOGS)

MERGE_GRAPHS = f"""
WITH {LOADED}, {_NAMES},
archived AS (
    SELECT 'User' AS node_type, subject, id AS user_name, NULL AS computer FROM people
    WHERE id IS NOT NULL
    UNION ALL SELECT 'Computer', subject, NULL, id FROM hosts WHERE id IS NOT NULL
    UNION ALL SELECT 'ComputerUser', * FROM logins WHERE user_name || computer IS NOT NULL),
aimed_at AS (
    SELECT unnest([computer_user_node, source_computer_user_node, destination_computer_user_node,
                   source_computer_node, destination_computer_node, resolved_computer_node])
               AS subject,
           unnest(repeat(['ComputerUser'], 3) || repeat(['Computer'], 3)) AS node_type, 1 AS edge
    FROM loaded),
merged AS (
    SELECT node_type, user_name, computer, count(*) AS merged_nodes, sum(from_events) AS from_events
    FROM (FROM (WITH {_ENTITIES_OF_LOGS})
          UNION ALL FROM (WITH {SPLIT_LINES}, {_TEXT_LOGS}, {_ENTITIES_OF_LOGS})
          UNION ALL SELECT node_type, user_name, computer, count(edge)
          FROM archived LEFT JOIN aimed_at USING (node_type, subject)
          GROUP BY node_type, subject, user_name, computer)
    GROUP BY ALL)
SELECT node_type,
       '_:' || CASE node_type WHEN 'User' THEN 'user' WHEN 'Computer' THEN 'comp' ELSE 'cu' END
           || row_number() OVER (PARTITION BY node_type ORDER BY user_name, computer) AS subject,
       user_name, computer, merged_nodes,
       (from_events + CASE node_type WHEN 'User' THEN count(*) OVER (PARTITION BY user_name) - 1
                                     WHEN 'Computer' THEN count(*) OVER (PARTITION BY computer) - 1
                                     ELSE 0 END)::BIGINT AS incoming_edges
FROM merged"""

GRAPH_TO_LOGS = f"""
WITH {LOADED}, {_NAMES},
logs (node_type, log_name) AS (
    VALUES ('AuthEvent', 'auth'), ('ProcessEvent', 'proc'), ('FlowDuration', 'flows'),
           ('DnsEvent', 'dns'), ('CompromiseEvent', 'redteam'))
SELECT log_name, e.subject, coalesce(event_time, start_time) AS event_time,
       s.user_name AS src_user, d.user_name AS dst_user, p.user_name,
       coalesce(s.computer, a.id, if(log_name = 'redteam', p.computer, NULL)) AS src_computer,
       coalesce(d.computer, b.id) AS dst_computer,
       if(log_name = 'proc', p.computer, NULL) AS computer, r.id AS resolved_computer,
       auth_type, logon_type, auth_orientation, outcome, process_name, event_type, duration,
       try_cast(source_port AS INT) AS src_port, try_cast(destination_port AS INT) AS dst_port,
       protocol::VARCHAR AS protocol, packets, bytes, occurrences
FROM loaded e JOIN logs USING (node_type)
LEFT JOIN logins s ON s.subject = source_computer_user_node
LEFT JOIN logins d ON d.subject = destination_computer_user_node
LEFT JOIN logins p ON p.subject = computer_user_node
LEFT JOIN hosts a ON a.subject = source_computer_node
LEFT JOIN hosts b ON b.subject = destination_computer_node
LEFT JOIN hosts r ON r.subject = resolved_computer_node"""
