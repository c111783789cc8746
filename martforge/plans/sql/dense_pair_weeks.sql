-- Each pair's bounds range-joined to the calendar, then the facts left-joined on the week.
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
b AS (SELECT user_id, object_id, min(report_dt) AS lo, max(report_dt) AS hi FROM f GROUP BY user_id, object_id),
cal AS (SELECT CAST(t.d AS DATE) AS calend_dt
        FROM (SELECT min(lo) AS lo, max(hi) AS hi FROM b) s, generate_series(s.lo, s.hi, INTERVAL 7 DAY) AS t(d))
SELECT b.user_id, b.object_id, c.calend_dt, f.num_meetings
FROM b JOIN cal c ON c.calend_dt BETWEEN b.lo AND b.hi
LEFT JOIN f ON f.user_id = b.user_id AND f.object_id = b.object_id AND f.report_dt = c.calend_dt
