"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.activity`."""

from eventgraph.jobs.nodes_sql import ENTITIES

USER_PROFILES = f"""
WITH {ENTITIES}
SELECT *,
       (SELECT count(*) FROM auth_log WHERE src_user = u.user_name) AS auths,
       (SELECT count(*) FROM auth_log
        WHERE src_user = u.user_name AND outcome = 'Fail') AS failures,
       (SELECT count(DISTINCT dst_user) FROM auth_log
        WHERE src_user = u.user_name AND dst_user <> src_user) AS other_accounts,
       (SELECT count(DISTINCT process_name) FROM proc_log WHERE user_name = u.user_name)
           AS processes,
       EXISTS (FROM redteam_log WHERE user_name = u.user_name) AS compromised
FROM (SELECT user_name, min(event_time) AS first_seen, max(event_time) AS last_seen,
             count(DISTINCT computer) AS computers
      FROM mentions WHERE user_name IS NOT NULL GROUP BY ALL) u"""

COMPUTER_LINKS = """
SELECT src_computer, dst_computer, count(*) FILTER (log = 'auth') AS auths,
       count(*) FILTER (log = 'flows') AS flows, count(*) FILTER (log = 'dns') AS lookups,
       count(*) FILTER (log = 'redteam') AS compromises, coalesce(sum(bytes), 0)::BIGINT AS bytes,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT 'flows' AS log, event_time, src_computer, dst_computer, bytes FROM flow_log
      UNION ALL SELECT 'auth', event_time, src_computer, dst_computer, NULL FROM auth_log
      UNION ALL SELECT 'dns', event_time, src_computer, resolved_computer, NULL FROM dns_log
      UNION ALL SELECT 'redteam', event_time, src_computer, dst_computer, NULL FROM redteam_log)
WHERE src_computer <> dst_computer GROUP BY ALL"""

COMPUTER_TIMELINE = """
WITH named AS (
    SELECT event_time, computer, 'proc' AS role FROM proc_log
    UNION ALL SELECT event_time, unnest([src_computer, dst_computer]),
                     unnest(['auth_src', 'auth_dst']) FROM auth_log
    UNION ALL SELECT event_time, unnest([src_computer, dst_computer]),
                     unnest(['flow_src', 'flow_dst']) FROM flow_log
    UNION ALL SELECT event_time, unnest([src_computer, resolved_computer]),
                     unnest(['dns_src', 'dns_resolved']) FROM dns_log
    UNION ALL SELECT event_time, unnest([src_computer, dst_computer]),
                     unnest(['redteam_src', 'redteam_dst']) FROM redteam_log)
SELECT computer, row_number() OVER w AS step, event_time, role, mentions,
       lag(role) OVER w AS previous_role, event_time - lag(event_time) OVER w AS gap_seconds
FROM (SELECT *, count(*) AS mentions FROM named WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY computer ORDER BY event_time, role)"""

PROCESS_PREVALENCE = """
WITH used AS (FROM proc_log WHERE COLUMNS(*) IS NOT NULL AND event_type = 'Start')
SELECT process_name, count(*) AS starts, count(DISTINCT computer) AS computers,
       count(DISTINCT user_name) AS users, min(event_time) AS first_time,
       first(computer ORDER BY event_time, computer) AS first_computer,
       first(user_name ORDER BY event_time, computer, user_name) AS first_user,
       computers / (SELECT count(DISTINCT computer) FROM used) AS computer_share
FROM used GROUP BY process_name"""

DAILY_GRAPH_GROWTH = f"""
WITH {ENTITIES},
days AS (
    SELECT DISTINCT node_type, node_id, floor(event_time / 86400)::BIGINT AS day
    FROM (SELECT 'User' AS node_type, node_id, event_time FROM mentions JOIN users USING (user_name)
          UNION ALL SELECT 'Computer', node_id, event_time
          FROM computer_mentions JOIN computers USING (computer)
          UNION ALL SELECT 'ComputerUser', node_id, event_time
          FROM mentions JOIN pairs USING (user_name, computer))
    WHERE event_time IS NOT NULL)
SELECT node_type, day, count(*) AS active_nodes, count(*) FILTER (day = first_day) AS new_nodes,
       (sum(new_nodes) OVER (PARTITION BY node_type ORDER BY day))::BIGINT AS known_nodes
FROM (SELECT *, min(day) OVER (PARTITION BY node_type, node_id) AS first_day FROM days)
GROUP BY node_type, day"""

_IN_HOUR = "event_time BETWEEN r.event_time AND r.event_time + 3600"

COMPROMISE_CONTEXT = f"""
SELECT *,
       (SELECT count(*) FROM auth_log WHERE src_computer = r.dst_computer AND {_IN_HOUR}
        AND dst_computer <> src_computer) AS auths_out,
       (SELECT count(*) FROM proc_log WHERE computer = r.dst_computer AND {_IN_HOUR}
        AND event_type = 'Start') AS process_starts,
       (SELECT count(*) FROM dns_log WHERE src_computer = r.dst_computer AND {_IN_HOUR}) AS lookups,
       (SELECT count(*) FROM flow_log WHERE src_computer = r.dst_computer AND {_IN_HOUR})
           AS flows_out,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM flow_log
        WHERE src_computer = r.dst_computer AND {_IN_HOUR}) AS bytes_out
FROM (SELECT DISTINCT * FROM redteam_log WHERE COLUMNS(*) IS NOT NULL) r"""
