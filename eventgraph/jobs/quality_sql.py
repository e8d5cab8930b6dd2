"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.quality`."""

from eventgraph.jobs.nodes_sql import ENTITIES
from eventgraph.sources.logs import LOGS

COLUMN_COUNTS = " UNION ALL ".join(
    rf"""
    SELECT '{log.name}' AS log_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS nulls, (count(*) - count(v)) / nullif(count(*), 0) AS null_share,
           count(*) FILTER (v = '') AS empties, count(*) FILTER (v <> trim(v, ' ')) AS padded,
           count(*) FILTER (regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii,
           count(*) FILTER (regexp_matches(v, '[\\"\n\r\t]')) AS need_escaping
    FROM (SELECT {column}::VARCHAR AS v FROM {log.table})"""
    for log in LOGS
    for column in log.types
)

NULL_PROFILE = f"""
SELECT log_name, column_name, "nulls", null_share FROM ({COLUMN_COUNTS}) WHERE "nulls" > 0"""

DUPLICATE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{log.name}' AS log_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           count(*) FILTER (n > 1) AS repeated_groups,
           coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT *, count(*) AS n FROM {log.table} GROUP BY ALL)""" for log in LOGS)

ROW_COUNTS = f"""
SELECT coalesce(log_name, 'all') AS log_name, sum(row_count)::BIGINT AS row_count
FROM ({DUPLICATE_PROFILE}) logs GROUP BY ROLLUP (logs.log_name)"""

COLLAPSE_SETTINGS_ADVICE = f"""
SELECT log_name, repeated_groups,
       repeated_groups > 0 AND log_name NOT IN ('flows', 'redteam') AS collapse_missing,
       repeated_groups = 0 AND log_name IN ('flows', 'redteam') AS collapse_needless
FROM ({DUPLICATE_PROFILE})"""

UNEXPECTED_EVENT_TYPES = """
SELECT count(*) AS row_count, count(*) FILTER (event_type NOT IN ('Start', 'End')) AS unexpected,
       (unexpected * 1000 // nullif(row_count, 0)) / 10 AS percent
FROM proc_log"""

LOG_STATISTICS = f"""
SELECT log_name, 'rows' AS measure, row_count AS amount FROM ({ROW_COUNTS})
UNION ALL SELECT log_name, 'nulls:' || column_name, "nulls" FROM ({NULL_PROFILE})
UNION ALL SELECT log_name, unnest(['repeated_groups', 'surplus_rows']),
                 unnest([repeated_groups, surplus_rows]) FROM ({DUPLICATE_PROFILE})
UNION ALL SELECT log_name, unnest(['collapse_missing', 'collapse_needless']),
                 unnest([collapse_missing, collapse_needless])::BIGINT
          FROM ({COLLAPSE_SETTINGS_ADVICE})
UNION ALL SELECT 'proc', unnest(['unexpected_types', 'unexpected_permille']),
                 unnest([unexpected, unexpected * 1000 // nullif(row_count, 0)])
          FROM ({UNEXPECTED_EVENT_TYPES})"""

CATEGORY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS category, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM {table}) AS share,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column in (
        ("auth_log", "auth_type"),
        ("auth_log", "logon_type"),
        ("auth_log", "auth_orientation"),
        ("auth_log", "outcome"),
        ("proc_log", "event_type"),
        ("flow_log", "protocol"),
    )
)

NAME_VARIANTS = f"""
WITH {ENTITIES}
SELECT *, first(name) OVER w AS usual_name, first(mentions) OVER w AS usual_mentions
FROM (SELECT 'User' AS node_type, user_name AS name, count(*) AS mentions FROM mentions GROUP BY ALL
      UNION ALL SELECT 'Computer', computer, count(*) FROM computer_mentions GROUP BY ALL)
WINDOW w AS (PARTITION BY node_type, lower(trim(name, ' ')) ORDER BY mentions DESC, name)
QUALIFY name <> usual_name"""

LOG_COVERAGE_GAPS = " UNION ALL ".join(
    f"""
    SELECT '{log.name}' AS log_name, lag(event_time) OVER (ORDER BY event_time) AS last_before,
           event_time AS first_after, first_after - last_before AS gap_seconds
    FROM {log.table} WHERE event_time IS NOT NULL QUALIFY gap_seconds > 1800"""
    for log in LOGS
)
