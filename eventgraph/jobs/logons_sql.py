"""DuckDB SQL for the results of the jobs in :mod:`eventgraph.jobs.logons`."""

REMOTE_LOGONS = """
remote AS (
    FROM auth_log
    WHERE auth_orientation = 'LogOn' AND outcome = 'Success' AND src_computer <> dst_computer)"""

LABEL_AUTH_EVENTS = """
SELECT event_time, src_user, src_computer, dst_computer, outcome,
       EXISTS (FROM redteam_log r
               WHERE r.event_time = a.event_time AND r.user_name = a.src_user
                 AND r.src_computer = a.src_computer AND r.dst_computer = a.dst_computer)
           AS is_compromise,
       event_time = min(event_time) OVER (PARTITION BY src_user, src_computer, dst_computer)
           AS is_first
FROM auth_log a WHERE event_time || src_user || src_computer || dst_computer IS NOT NULL"""

LOGON_SESSIONS = """
SELECT user_name, computer, logon_type, event_time AS start_time,
       CASE WHEN lead(auth_orientation) OVER w = 'LogOff' THEN lead(event_time) OVER w END
           AS end_time,
       end_time - start_time AS duration, from_computer
FROM (SELECT dst_user AS user_name, dst_computer AS computer, logon_type, event_time,
             auth_orientation, min(src_computer) AS from_computer
      FROM auth_log
      WHERE outcome = 'Success' AND auth_orientation IN ('LogOn', 'LogOff')
        AND event_time || dst_user || dst_computer || logon_type IS NOT NULL
      GROUP BY ALL)
WINDOW w AS (PARTITION BY user_name, computer, logon_type
             ORDER BY event_time, auth_orientation DESC)
QUALIFY auth_orientation = 'LogOn'"""

FAILURES_BEFORE_SUCCESS = """
WITH used AS (FROM auth_log WHERE auth_orientation = 'LogOn')
SELECT src_user, src_computer, dst_computer, s.event_time, count(*) AS failures,
       min(f.event_time) AS first_failure_time
FROM (SELECT DISTINCT src_user, src_computer, dst_computer, event_time FROM used
      WHERE outcome = 'Success') s
JOIN used f USING (src_user, src_computer, dst_computer)
WHERE f.outcome = 'Fail' AND f.event_time BETWEEN s.event_time - 300 AND s.event_time
GROUP BY ALL HAVING count(*) >= 5"""

PASSWORD_SPRAY_SOURCES = """
WITH used AS (
    FROM auth_log WHERE auth_orientation = 'LogOn' AND outcome = 'Fail' AND src_user IS NOT NULL)
SELECT src_computer, s.event_time, count(DISTINCT src_user) AS accounts, count(*) AS failures
FROM (SELECT DISTINCT src_computer, event_time FROM used) s JOIN used f USING (src_computer)
WHERE f.event_time > s.event_time - 3600 AND f.event_time <= s.event_time
GROUP BY ALL HAVING accounts >= 5"""

LATERAL_MOVEMENT_HOPS = f"""
WITH {REMOTE_LOGONS}, used AS (FROM remote WHERE src_user || dst_user IS NOT NULL)
SELECT o.src_user AS user_name, i.src_computer AS from_computer, o.src_computer AS via_computer,
       o.dst_computer AS to_computer, i.event_time AS in_time, o.event_time AS out_time
FROM used o JOIN used i ON i.dst_user = o.src_user AND i.dst_computer = o.src_computer
                       AND o.event_time - i.event_time BETWEEN 1 AND 3600
QUALIFY row_number() OVER (PARTITION BY user_name, via_computer, to_computer, out_time
                           ORDER BY in_time DESC, from_computer) = 1
    AND from_computer <> to_computer"""

PROCESS_LOGON_ATTRIBUTION = """
WITH starts AS (
    SELECT *, row_number() OVER () AS row_id FROM proc_log
    WHERE event_type = 'Start' AND event_time || user_name || computer IS NOT NULL),
logons AS (
    FROM auth_log
    WHERE auth_orientation = 'LogOn' AND outcome = 'Success' AND src_computer IS NOT NULL)
SELECT p.event_time, user_name, computer, process_name, a.event_time AS logon_time,
       src_computer AS from_computer, logon_type
FROM starts p LEFT JOIN logons a ON dst_user = user_name AND dst_computer = computer
                                AND a.event_time BETWEEN p.event_time - 86400 AND p.event_time
QUALIFY row_number() OVER (PARTITION BY row_id
                           ORDER BY logon_time DESC, from_computer, logon_type NULLS LAST) = 1"""

AUTH_VOLUME_SPIKES = """
WITH daily AS (
    SELECT dst_computer AS computer, floor(event_time / 86400)::BIGINT AS day, count(*) AS auths
    FROM auth_log WHERE event_time || dst_computer IS NOT NULL GROUP BY ALL)
SELECT d.computer, d.day, d.auths, avg(coalesce(b.auths, 0)) AS baseline_mean,
       stddev_pop(coalesce(b.auths, 0)) AS baseline_sd,
       (d.auths - baseline_mean) / greatest(baseline_sd, 1) AS score
FROM (SELECT *, unnest(range(day - 7, day)) AS earlier FROM daily) d
LEFT JOIN daily b ON b.computer = d.computer AND b.day = d.earlier
WHERE d.day >= (SELECT min(day) FROM daily) + 7 GROUP BY d.computer, d.day, d.auths"""
