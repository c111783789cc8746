-- Tail grid (run date 2026-12-01), 4-row rolling sums, islands started by fact weeks, carried five rows.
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
b AS (SELECT user_id, object_id, min(report_dt) AS lo, least(max(report_dt) + 28, DATE '2026-12-01') AS hi
      FROM f GROUP BY user_id, object_id),
cal AS (SELECT CAST(t.d AS DATE) AS calend_dt
        FROM (SELECT min(lo) AS lo, max(hi) AS hi FROM b) s, generate_series(s.lo, s.hi, INTERVAL 7 DAY) AS t(d)),
g AS (SELECT b.user_id, b.object_id, c.calend_dt, f.report_dt, f.num_meetings
      FROM b JOIN cal c ON c.calend_dt BETWEEN b.lo AND b.hi
      LEFT JOIN f ON f.user_id = b.user_id AND f.object_id = b.object_id AND f.report_dt = c.calend_dt),
s AS (SELECT *,
        CAST(sum(num_meetings) OVER (PARTITION BY user_id, object_id ORDER BY calend_dt
                                     ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_num_meetings,
        CAST(count(report_dt) OVER (PARTITION BY user_id, object_id ORDER BY calend_dt
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS island
      FROM g),
i AS (SELECT *,
        CAST(row_number() OVER (PARTITION BY user_id, object_id, island ORDER BY calend_dt) AS INTEGER) AS rn,
        max(sum_num_meetings) OVER (PARTITION BY user_id, object_id, island) AS island_value,
        min(calend_dt) OVER (PARTITION BY user_id, object_id, island) AS anchor_dt
      FROM s)
SELECT user_id, object_id, calend_dt, report_dt, num_meetings, sum_num_meetings, island, rn, island_value, anchor_dt,
       CASE WHEN rn <= 5 THEN island_value END AS carried_value,
       CASE WHEN rn <= 5 THEN anchor_dt END AS carried_anchor_dt,
       CASE WHEN rn <= 5 THEN calend_dt END AS new_report_dt
FROM i
