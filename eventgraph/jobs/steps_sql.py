"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.steps`."""

from eventgraph.jobs.nodes_sql import ENTITIES

USER_MENTIONS = "SELECT unnest([src_user, dst_user]) AS user_name FROM auth_log"
PAIR_MENTIONS = f"WITH {ENTITIES} SELECT user_name, computer FROM mentions"
COMPUTER_MENTIONS = f"WITH {ENTITIES} SELECT computer FROM computer_mentions"
DISTINCT_PAIRS = f"WITH {ENTITIES} SELECT user_name, computer FROM pairs"
USER_IDENTITIES = f"WITH {ENTITIES} SELECT user_name, login, domain FROM users"
ID_MAPPINGS = f"WITH {ENTITIES} FROM entities"
COLLAPSED_ROWS = (
    "SELECT *, nullif(count(*), 1) AS occurrences FROM flow_log GROUP BY ALL"
)
UNCOLLAPSED_ROWS = "SELECT *, NULL::BIGINT AS occurrences FROM proc_log"
IDENTIFIED_ROWS = "SELECT row_number() OVER () AS node_id, * FROM dns_log"

FLOW_INTERVALS = """
SELECT event_time AS start_time, * EXCLUDE (event_time), event_time + duration AS end_time
FROM flow_log"""

ORDERED_ROWS = """
SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, src_computer NULLS FIRST,
                          resolved_computer NULLS FIRST) AS node_id, *
FROM dns_log"""

RESOLVED_LOOKUPS = f"""
WITH {ENTITIES}
SELECT event_time, s.node_id AS src_computer_id, d.node_id AS resolved_computer_id
FROM dns_log JOIN computers s ON s.computer = src_computer
             JOIN computers d ON d.computer = resolved_computer"""

RESOLVED_PROCESSES = f"""
WITH {ENTITIES}
SELECT event_time, process_name, event_type, node_id AS computer_user_id
FROM proc_log JOIN pairs USING (user_name, computer)"""

RESOLVED_AUTHENTICATIONS = f"""
WITH {ENTITIES}
SELECT event_time, auth_type, logon_type, auth_orientation, outcome,
       s.node_id AS src_computer_user_id, d.node_id AS dst_computer_user_id
FROM auth_log JOIN pairs s ON s.user_name = src_user AND s.computer = src_computer
              JOIN pairs d ON d.user_name = dst_user AND d.computer = dst_computer"""
