-- Week 2026-11-29: its row in a mart rebuilt from the whole log against the row appended on 2026-12-01
-- from what was loaded by then, per pair in either.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
),
f AS (SELECT user_id, object_id, report_dt, count(*) AS n FROM v WHERE channel = 'meeting' GROUP BY ALL),
k AS (SELECT user_id, object_id, report_dt, count(*) AS n FROM v WHERE channel = 'meeting' AND loaded_at < TIMESTAMP '2026-12-01 00:00:00' GROUP BY ALL),
b AS (SELECT user_id, object_id, min(report_dt) AS lo, max(report_dt) AS hi FROM f GROUP BY ALL),
r AS (
  SELECT b.user_id, b.object_id,
         (SELECT n FROM f WHERE f.user_id = b.user_id AND f.object_id = b.object_id AND f.report_dt = DATE '2026-11-29') AS rebuild_num,
         (SELECT sum(n) FROM f WHERE f.user_id = b.user_id AND f.object_id = b.object_id
            AND f.report_dt BETWEEN DATE '2026-11-08' AND DATE '2026-11-29') AS rebuild_sum
  FROM b WHERE DATE '2026-11-29' BETWEEN b.lo AND b.hi
),
a AS (
  SELECT user_id, object_id, sum(CASE WHEN report_dt = DATE '2026-11-29' THEN n END) AS append_num, sum(n) AS append_sum
  FROM k WHERE report_dt BETWEEN DATE '2026-11-08' AND DATE '2026-11-29' GROUP BY ALL
)
SELECT coalesce(r.user_id, a.user_id) AS user_id, coalesce(r.object_id, a.object_id) AS object_id,
       DATE '2026-11-29' AS calend_dt,
       CAST(r.rebuild_num AS BIGINT) AS rebuild_num, CAST(r.rebuild_sum AS BIGINT) AS rebuild_sum,
       CAST(a.append_num AS BIGINT) AS append_num, CAST(a.append_sum AS BIGINT) AS append_sum,
       CASE WHEN a.user_id IS NULL THEN 'only_rebuild' WHEN r.user_id IS NULL THEN 'only_append'
            WHEN r.rebuild_num IS NOT DISTINCT FROM a.append_num AND r.rebuild_sum IS NOT DISTINCT FROM a.append_sum THEN 'same'
            ELSE 'different' END AS status
FROM r FULL JOIN a ON r.user_id = a.user_id AND r.object_id = a.object_id
