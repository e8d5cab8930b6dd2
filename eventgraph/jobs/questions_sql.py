"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.questions`."""

from eventgraph.jobs.loading_sql import LOADED, TRIPLES
from eventgraph.jobs.nodes_sql import ENTITIES, EVENT_EDGES, GRAPH

FIRST_USERS = f"WITH {ENTITIES} FROM users WHERE node_id <= 10"

_FIRST_LOGONS = f"""
{ENTITIES},
logons AS (
    SELECT u.*, p.computer AS login_computer, dst_user, dst_computer
    FROM users u LEFT JOIN pairs p USING (user_name)
    LEFT JOIN (FROM auth_log WHERE event_time || dst_user || dst_computer IS NOT NULL)
        ON src_user = p.user_name AND src_computer = p.computer
    WHERE u.node_id <= 10)"""

USER_LOGONS = f"WITH {_FIRST_LOGONS} SELECT * EXCLUDE (node_id) FROM logons"

USER_LOGONS_NESTED = f"""
WITH {_FIRST_LOGONS},
per_login AS (
    SELECT node_id, user_name, login, domain, login_computer,
           coalesce(list(struct_pack(computer := dst_computer, user_name := dst_user)
                         ORDER BY dst_computer, dst_user) FILTER (dst_user IS NOT NULL), [])
               AS logs_onto
    FROM logons GROUP BY ALL)
SELECT node_id, user_name, login, domain,
       coalesce(list(struct_pack(computer := login_computer, logs_onto := logs_onto)
                     ORDER BY login_computer) FILTER (login_computer IS NOT NULL), []) AS logins
FROM per_login GROUP BY ALL"""

_LOADED_TYPES = f"""
{LOADED},
users AS (FROM loaded WHERE node_type = 'User'),
computers AS (FROM loaded WHERE node_type = 'Computer'),
pairs AS (FROM loaded WHERE node_type = 'ComputerUser'),
auths AS (FROM loaded WHERE node_type = 'AuthEvent')"""

LOADED_USER_LOGONS = f"""
WITH {_LOADED_TYPES}
SELECT u.subject AS user_node, u.id AS user_name, p.subject AS login_node, c.id AS login_computer,
       du.id AS dst_user, dc.id AS dst_computer
FROM users u LEFT JOIN pairs p ON p.user_node = u.subject
LEFT JOIN computers c ON c.subject = p.computer_node
LEFT JOIN auths a ON a.source_computer_user_node = p.subject
LEFT JOIN pairs d ON d.subject = a.destination_computer_user_node
LEFT JOIN users du ON du.subject = d.user_node
LEFT JOIN computers dc ON dc.subject = d.computer_node"""

FOLLOW_EDGE = f"""
WITH {_LOADED_TYPES}
SELECT a.subject, a.event_time, p.subject AS pair_node, u.id AS user_name, u.domain,
       c.id AS computer
FROM auths a LEFT JOIN pairs p ON p.subject = a.destination_computer_user_node
LEFT JOIN users u ON u.subject = p.user_node
LEFT JOIN computers c ON c.subject = p.computer_node"""

FOLLOW_FILTERED = f"""
WITH {_LOADED_TYPES}
SELECT c.subject AS computer_node, c.id AS computer, e.subject AS event_node, e.event_time,
       e.occurrences
FROM computers c LEFT JOIN loaded e
    ON e.destination_computer_node = c.subject AND e.node_type = 'CompromiseEvent'"""

FOLLOW_REVERSE = f"""
WITH {GRAPH}, {EVENT_EDGES},
edges AS (
    FROM event_edges
    UNION ALL SELECT 'ComputerUser', NULL, NULL, unnest(['user', 'computer']),
                     unnest(['User', 'Computer']), unnest([user_id, computer_id]) FROM pairs)
SELECT node_type, user_name, computer, edge, child_type, count(edge) AS children,
       min(start_time) AS first_time, max(start_time) AS last_time
FROM entities LEFT JOIN edges USING (node_type, node_id) GROUP BY ALL"""

DEGREE_DISTRIBUTION = f"""
SELECT node_type, edge, child_type, pow(2, floor(log2(children)))::BIGINT AS degree_from,
       count(*) AS entities, sum(children)::BIGINT AS edges, max(children) AS max_degree
FROM ({FOLLOW_REVERSE}) WHERE children > 0 GROUP BY ALL"""

TRIPLE_PATTERN_MATCH = f"""
WITH {TRIPLES}, edges AS (FROM triples WHERE is_edge), literals AS (FROM triples WHERE NOT is_edge)
SELECT u.object AS user_name, c.object AS computer, count(DISTINCT e.subject) AS compromises
FROM literals e
JOIN edges ep ON ep.subject = e.subject AND ep.predicate = 'computerUser'
JOIN edges pu ON pu.subject = ep.object AND pu.predicate = 'user'
JOIN edges qu ON qu.object = pu.object AND qu.predicate = 'user'
JOIN edges qc ON qc.subject = qu.subject AND qc.predicate = 'computer'
JOIN literals u ON u.subject = pu.object AND u.predicate = 'id'
JOIN literals c ON c.subject = qc.object AND c.predicate = 'id'
WHERE e.predicate = 'node.type' AND e.object = 'CompromiseEvent' GROUP BY ALL"""

LOOKUP_EXACT = f"""
WITH {LOADED}
SELECT predicate, wanted_value, subject, node_type
FROM (SELECT subject, node_type,
             unnest(['id', 'id', 'login', 'authType', 'outcome', 'processName']) AS predicate,
             unnest(['K7', 'BACKUPSVC', 'GUEST ACCESS', 'NTLM', 'Fail', 'X3']) AS wanted_value,
             unnest([id, id, login, auth_type, outcome, process_name]) AS found
      FROM loaded)
WHERE found = wanted_value"""

LOOKUP_RANGE = f"""
WITH {LOADED}
SELECT 'time' AS predicate, subject, node_type, event_time AS amount FROM loaded
WHERE event_time BETWEEN 604800 AND 691199
UNION ALL SELECT 'duration', subject, node_type, duration FROM loaded WHERE duration <= 1
UNION ALL SELECT 'bytes', subject, node_type, bytes FROM loaded WHERE bytes >= 100000
UNION ALL SELECT 'occurrences', subject, node_type, occurrences FROM loaded WHERE occurrences >= 3
UNION ALL SELECT 'destinationPort', subject, node_type, destination_port FROM loaded
WHERE destination_port = 445"""

LOOKUP_HOURS = """
WITH moments AS (
    SELECT 'AuthEvent' AS node_type, event_time, src_user, dst_user, src_computer, dst_computer
    FROM auth_log WHERE src_user || dst_user || src_computer || dst_computer IS NOT NULL
    UNION ALL SELECT 'ProcessEvent', event_time, user_name, NULL, computer, NULL
    FROM proc_log WHERE user_name || computer IS NOT NULL
    UNION ALL SELECT 'DnsEvent', event_time, NULL, NULL, src_computer, resolved_computer
    FROM dns_log WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'CompromiseEvent', event_time, user_name, NULL, src_computer, dst_computer
    FROM (SELECT DISTINCT * FROM redteam_log WHERE COLUMNS(*) IS NOT NULL)
    UNION ALL SELECT 'FlowDuration', event_time, NULL, NULL, src_computer, dst_computer
    FROM (SELECT DISTINCT * FROM flow_log)
    WHERE duration || src_computer || dst_computer IS NOT NULL)
SELECT node_type,
       strftime(TIMESTAMP '2024-03-01' + to_seconds(event_time), '%Y-%m-%dT%H:%M:%SZ') AS time_utc,
       src_user, dst_user, src_computer, dst_computer
FROM moments WHERE time_utc >= '2024-03-10T01:30:00Z' AND time_utc < '2024-03-10T09:15:00Z'"""

LOADED_USER_LOGONS_NESTED = f"""
WITH {LOADED},
pairs AS (
    SELECT p.subject AS pair_node, c.subject AS computer_node, c.id AS computer,
           u.subject AS user_node, u.id AS user_name
    FROM loaded p
    LEFT JOIN loaded c ON c.subject = p.computer_node AND c.node_type = 'Computer'
    LEFT JOIN loaded u ON u.subject = p.user_node AND u.node_type = 'User'
    WHERE p.node_type = 'ComputerUser'),
routes AS (
    SELECT source_computer_user_node AS source, pairs.*, count(*) AS events
    FROM loaded JOIN pairs ON pair_node = destination_computer_user_node
    WHERE node_type = 'AuthEvent' GROUP BY ALL),
logins AS (
    SELECT user_node AS owner, pair_node, computer_node, computer, coalesce((
        SELECT list(struct_pack(r.pair_node, r.computer_node, r.computer, r.user_node, r.user_name,
                                r.events) ORDER BY r.pair_node)
        FROM routes r WHERE source = pairs.pair_node), []) AS logs_onto
    FROM pairs)
SELECT subject AS user_node, id AS user_name, login, domain, coalesce((
    SELECT list(struct_pack(l.pair_node, l.computer_node, l.computer, l.logs_onto)
                ORDER BY l.pair_node)
    FROM logins l WHERE owner = subject), []) AS logins
FROM loaded WHERE node_type = 'User'"""

QUERY_LOADED_GRAPH = f"""
WITH {LOADED},
paths AS (
    SELECT 1 AS question, e.subject, e.id
    FROM loaded a JOIN loaded b ON b.user_node = a.subject
    JOIN loaded c ON c.source_computer_user_node = b.subject
    JOIN loaded d ON d.subject = c.destination_computer_user_node
    JOIN loaded e ON e.subject = d.computer_node
    WHERE [a.node_type, b.node_type, c.node_type, d.node_type, e.node_type]
        = ['User', 'ComputerUser', 'AuthEvent', 'ComputerUser', 'Computer']
      AND a.domain = 'ANNEX1' AND c.auth_orientation = 'LogOn' AND c.outcome = 'Success'
    UNION ALL
    SELECT 2, d.subject, d.id
    FROM loaded a JOIN loaded b ON b.subject = a.destination_computer_node
    JOIN loaded c ON c.source_computer_node = b.subject
    JOIN loaded d ON d.subject = c.destination_computer_node
    WHERE [a.node_type, b.node_type, c.node_type, d.node_type]
        = ['CompromiseEvent', 'Computer', 'FlowDuration', 'Computer'] AND c.bytes >= 1000
    UNION ALL
    SELECT 3, c.subject, c.id
    FROM loaded a JOIN loaded b ON b.computer_node = a.subject
    JOIN loaded c ON c.subject = b.user_node
    WHERE [a.node_type, b.node_type, c.node_type] = ['Computer', 'ComputerUser', 'User']
      AND a.id = 'K7'
    UNION ALL
    SELECT 4, e.subject, e.id
    FROM loaded a JOIN loaded b ON b.subject = a.computer_user_node
    JOIN loaded c ON c.subject = b.computer_node
    JOIN loaded d ON d.source_computer_node = c.subject
    JOIN loaded e ON e.subject = d.resolved_computer_node
    WHERE [a.node_type, b.node_type, c.node_type, d.node_type, e.node_type]
        = ['ProcessEvent', 'ComputerUser', 'Computer', 'DnsEvent', 'Computer']
      AND a.process_name = 'X1' AND a.event_time BETWEEN 86400 AND 1814399)
SELECT question, subject, id, count(*) AS paths FROM paths GROUP BY ALL"""
