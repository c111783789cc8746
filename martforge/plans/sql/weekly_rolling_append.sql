-- Run on 2026-12-01: week W = 2026-11-29; only rows loaded before the run; four look-back weeks.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
    AND loaded_at < TIMESTAMP '2026-12-01 00:00:00'
),
m AS (SELECT * FROM v WHERE channel = 'meeting' AND report_dt BETWEEN DATE '2026-11-29' - 21 AND DATE '2026-11-29')
SELECT user_id, object_id, DATE '2026-11-29' AS calend_dt,
       CAST(nullif(count(CASE WHEN report_dt = DATE '2026-11-29' THEN 1 END), 0) AS BIGINT) AS num_meetings,
       CAST(count(*) AS BIGINT) AS sum_num_meetings
FROM m GROUP BY user_id, object_id
