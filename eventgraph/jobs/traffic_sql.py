"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.traffic`."""

from eventgraph.jobs.nodes_sql import PROCESS_RUNS

FLOW_PROCESS_OVERLAP = f"""
WITH {PROCESS_RUNS}
SELECT user_name, computer, process_name, start_time, end_time, count(event_time) AS flows,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM process_runs LEFT JOIN (FROM flow_log WHERE duration >= 0)
    ON src_computer = computer AND event_time <= end_time AND event_time + duration >= start_time
WHERE start_time + end_time IS NOT NULL GROUP BY ALL"""

FLOW_CONVERSATIONS = """
WITH used AS (
    SELECT *, least(src_computer, dst_computer) AS computer_a,
           greatest(src_computer, dst_computer) AS computer_b
    FROM flow_log
    WHERE event_time || protocol IS NOT NULL AND duration >= 0 AND src_computer <> dst_computer),
flagged AS (
    SELECT *, coalesce(event_time > 60 + max(event_time + duration) OVER (
        PARTITION BY computer_a, computer_b, protocol ORDER BY event_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM used)
SELECT computer_a, computer_b, protocol, min(event_time) AS start_time,
       max(event_time + duration) AS end_time, count(*) AS flows,
       coalesce(sum(bytes) FILTER (src_computer = computer_a), 0)::BIGINT AS bytes_a_to_b,
       coalesce(sum(bytes) FILTER (src_computer = computer_b), 0)::BIGINT AS bytes_b_to_a
FROM (SELECT *, count(*) FILTER (opens) OVER (
          PARTITION BY computer_a, computer_b, protocol ORDER BY event_time) AS conversation
      FROM flagged)
GROUP BY computer_a, computer_b, protocol, conversation"""

PEAK_CONCURRENT_FLOWS = """
WITH seconds AS (
    SELECT dst_computer AS computer, moment, count(*) AS open,
           count(*) FILTER (moment = event_time) AS began
    FROM (SELECT *, unnest(generate_series(event_time, event_time + duration)) AS moment
          FROM flow_log WHERE dst_computer IS NOT NULL)
    GROUP BY ALL)
SELECT computer, sum(began)::BIGINT AS flows, max(open) AS peak,
       first(moment ORDER BY open DESC, moment) AS peak_time, count(*) AS busy_seconds
FROM seconds GROUP BY computer"""

TRAFFIC_ROLLUP = """
SELECT CASE grouping(day, protocol, dst_port)
           WHEN 0 THEN 'port' WHEN 1 THEN 'protocol' WHEN 3 THEN 'day' ELSE 'all' END AS level,
       day, protocol, dst_port, count(*) AS flows, coalesce(sum(packets), 0)::BIGINT AS packets,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT src_computer) AS senders
FROM (SELECT *, floor(event_time / 86400)::BIGINT AS day FROM flow_log WHERE event_time IS NOT NULL)
GROUP BY ROLLUP (day, protocol, dst_port) HAVING count(*) > 0"""

TOP_TALKERS = """
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY bytes DESC, src_computer, dst_computer))::INT
           AS place,
       src_computer, dst_computer, bytes, flows,
       bytes / nullif(sum(bytes) OVER (PARTITION BY day), 0) AS day_share
FROM (SELECT floor(event_time / 86400)::BIGINT AS day, src_computer, dst_computer,
             sum(bytes)::BIGINT AS bytes, count(*) AS flows
      FROM flow_log WHERE event_time || src_computer || dst_computer || bytes IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10"""

SCAN_SOURCES = """
SELECT src_computer, floor(event_time / 300)::BIGINT * 300 AS window_start,
       count(DISTINCT (dst_computer, dst_port)) AS endpoints, count(DISTINCT dst_computer) AS hosts,
       count(DISTINCT dst_port) AS ports, count(*) AS probes
FROM flow_log
WHERE packets <= 2 AND event_time || src_computer || dst_computer || dst_port IS NOT NULL
GROUP BY ALL HAVING endpoints >= 10"""

BEACONING_PAIRS = """
WITH steps AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY src_computer, dst_computer, dst_port ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT src_computer, dst_computer, dst_port, event_time FROM flow_log)
    WHERE COLUMNS(*) IS NOT NULL),
medians AS (
    SELECT src_computer, dst_computer, dst_port,
           (list(gap ORDER BY gap NULLS LAST))[(count(gap) + 1) // 2] AS median_gap
    FROM steps GROUP BY ALL)
SELECT src_computer, dst_computer, dst_port, count(gap) AS gaps,
       count(*) FILTER (10 * abs(gap - median_gap) <= median_gap) AS regular_gaps, median_gap,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM steps JOIN medians USING (src_computer, dst_computer, dst_port)
GROUP BY ALL HAVING gaps >= 10 AND 5 * regular_gaps >= 4 * gaps"""
