"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.network`."""

from eventgraph.jobs.logons_sql import REMOTE_LOGONS

_EDGES = f"""
{REMOTE_LOGONS},
edges AS (SELECT DISTINCT src_computer AS src, dst_computer AS dst FROM remote),
vertices AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges)"""


def _mutual_reachability_sql(edges_sql: str) -> str:
    return f"""
    WITH RECURSIVE {_EDGES}, arcs AS ({edges_sql}),
    reach (origin, vertex) AS (
        SELECT vertex, vertex FROM vertices
        UNION SELECT origin, dst FROM reach JOIN arcs ON src = vertex)
    SELECT a.origin AS computer, min(a.vertex) AS component, count(*) AS component_size
    FROM reach a JOIN reach b ON a.origin = b.vertex AND a.vertex = b.origin GROUP BY ALL"""


LOGON_COMPONENTS = _mutual_reachability_sql(
    "FROM (FROM edges UNION SELECT dst, src FROM edges)"
)
LOGON_STRONG_COMPONENTS = _mutual_reachability_sql("FROM edges")

ATTACK_PATHS = f"""
WITH RECURSIVE {_EDGES},
reached (computer, hops, previous_computer, path) USING KEY (computer) AS (
    SELECT DISTINCT src_computer, 0, NULL::VARCHAR, [src_computer] FROM redteam_log
    WHERE src_computer IS NOT NULL
    UNION ALL
    SELECT dst, min(hops) + 1, min(src), list_append(arg_min(path, src), dst)
    FROM reached JOIN edges ON src = computer
    WHERE dst NOT IN (SELECT computer FROM recurring.reached) GROUP BY dst)
FROM reached"""

TEMPORAL_COMPROMISE_REACH = f"""
WITH RECURSIVE {REMOTE_LOGONS},
seeds AS (
    SELECT dst_computer AS computer, min(event_time) AS seed_time FROM redteam_log
    WHERE event_time || dst_computer IS NOT NULL GROUP BY ALL),
exposed (computer, since) AS (
    FROM seeds
    UNION SELECT dst_computer, min(event_time)
    FROM exposed JOIN remote ON src_computer = computer AND event_time > since GROUP BY ALL)
SELECT computer, min(since) AS exposed_time,
       min(since) IS NOT DISTINCT FROM min(seed_time) AS direct
FROM exposed LEFT JOIN seeds USING (computer) GROUP BY computer"""

APPROX_SIMILAR_USERS = f"""
WITH {REMOTE_LOGONS},
kept AS (
    FROM (SELECT DISTINCT src_user, dst_computer FROM remote WHERE src_user IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY dst_computer) <= 50),
sets AS (SELECT *, count(*) OVER (PARTITION BY src_user) AS size FROM kept QUALIFY size >= 3)
SELECT a.src_user AS user_a, b.src_user AS user_b, count(*) AS shared_computers,
       count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM sets a JOIN sets b ON a.dst_computer = b.dst_computer AND a.src_user < b.src_user
GROUP BY ALL HAVING similarity >= 0.5"""
