-- Every meeting pair crossed with the whole calendar of the usable log.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
),
f AS (
  SELECT user_id, object_id, report_dt, CAST(count(*) AS BIGINT) AS num_meetings
  FROM v WHERE channel = 'meeting' GROUP BY user_id, object_id, report_dt
),
cal AS (SELECT CAST(t.d AS DATE) AS calend_dt
        FROM (SELECT min(report_dt) AS lo, max(report_dt) AS hi FROM v) s, generate_series(s.lo, s.hi, INTERVAL 7 DAY) AS t(d)),
p AS (SELECT DISTINCT user_id, object_id FROM f)
SELECT p.user_id, p.object_id, c.calend_dt, f.num_meetings
FROM p CROSS JOIN cal c
LEFT JOIN f ON f.user_id = p.user_id AND f.object_id = p.object_id AND f.report_dt = c.calend_dt
