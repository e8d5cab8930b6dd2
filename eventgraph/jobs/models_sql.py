"""DuckDB SQL for the jobs in :mod:`eventgraph.jobs.models` whose results have a closed form."""

FLOW_OUTLIER_SCORES = """
WITH points AS (
    SELECT *, ln(1 + duration) AS x, ln(1 + packets) AS y, ln(1 + bytes) AS z FROM flow_log
    WHERE protocol IS NOT NULL AND duration >= 0 AND packets >= 0 AND bytes >= 0),
centred AS (
    SELECT *, x - avg(x) OVER p AS u, y - avg(y) OVER p AS v, z - avg(z) OVER p AS w,
           var_pop(x) OVER p + 0.01 AS a, covar_pop(x, y) OVER p AS b, covar_pop(x, z) OVER p AS c,
           var_pop(y) OVER p + 0.01 AS d, covar_pop(y, z) OVER p AS e, var_pop(z) OVER p + 0.01 AS f
    FROM points WINDOW p AS (PARTITION BY protocol))
SELECT event_time, src_computer, dst_computer, protocol, duration, packets, bytes,
       if(distance < 1e-9, 0, distance) AS score
FROM (SELECT *, ((d * f - e * e) * u * u + (a * f - c * c) * v * v + (a * d - b * b) * w * w
                 + 2 * (c * e - b * f) * u * v + 2 * (b * e - c * d) * u * w
                 + 2 * (b * c - a * e) * v * w)
                / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d)) AS distance
      FROM centred)"""

PROCESS_SEQUENCE_SURPRISE = """
WITH starts AS (
    SELECT DISTINCT * FROM proc_log WHERE COLUMNS(*) IS NOT NULL AND event_type = 'Start'),
steps AS (
    SELECT user_name, computer, event_time, process_name AS b, lag(process_name) OVER (
        PARTITION BY user_name, computer ORDER BY event_time, process_name) AS a
    FROM starts QUALIFY a IS NOT NULL),
training AS (FROM steps WHERE event_time < 1814400),
programs AS (SELECT 1 + count(DISTINCT process_name) FROM starts WHERE event_time < 1814400)
SELECT user_name, computer, floor(event_time / 86400)::BIGINT AS day, count(*) AS transitions,
       count(*) - count(n_ab) AS unseen,
       avg(-ln((coalesce(n_ab, 0) + 1) / (coalesce(n_a, 0) + (FROM programs)))) AS surprise
FROM steps
LEFT JOIN (SELECT a, b, count(*) AS n_ab FROM training GROUP BY ALL) USING (a, b)
LEFT JOIN (SELECT a, count(*) AS n_a FROM training GROUP BY ALL) USING (a)
WHERE event_time >= 1814400 GROUP BY user_name, computer, day"""
