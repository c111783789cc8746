-- Per-channel weekly counts on each pair's grid between its first and last active week, with 4-week sums.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
),
f AS (SELECT user_id, object_id, report_dt,
             CAST(count(CASE WHEN channel = 'meeting' THEN 1 END) AS BIGINT) AS meetings,
             CAST(count(CASE WHEN channel = 'call' THEN 1 END) AS BIGINT) AS calls,
             CAST(count(CASE WHEN channel = 'chat' THEN 1 END) AS BIGINT) AS chats,
             CAST(count(CASE WHEN channel = 'email' THEN 1 END) AS BIGINT) AS emails
      FROM v GROUP BY user_id, object_id, report_dt),
b AS (SELECT user_id, object_id, min(report_dt) AS lo, max(report_dt) AS hi FROM f GROUP BY user_id, object_id),
cal AS (SELECT CAST(t.d AS DATE) AS calend_dt
        FROM (SELECT min(lo) AS lo, max(hi) AS hi FROM b) s, generate_series(s.lo, s.hi, INTERVAL 7 DAY) AS t(d)),
g AS (SELECT b.user_id, b.object_id, c.calend_dt, f.meetings, f.calls, f.chats, f.emails
      FROM b JOIN cal c ON c.calend_dt BETWEEN b.lo AND b.hi
      LEFT JOIN f ON f.user_id = b.user_id AND f.object_id = b.object_id AND f.report_dt = c.calend_dt)
SELECT user_id, object_id, calend_dt, meetings, calls, chats, emails,
       CAST(sum(meetings) OVER w AS BIGINT) AS meetings_4w,
       CAST(sum(calls) OVER w AS BIGINT) AS calls_4w,
       CAST(sum(chats) OVER w AS BIGINT) AS chats_4w,
       CAST(sum(emails) OVER w AS BIGINT) AS emails_4w
FROM g
WINDOW w AS (PARTITION BY user_id, object_id ORDER BY calend_dt ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
