-- Reporting Sundays over the span of the usable log, ISO and ordinal week numbers.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
),
b AS (SELECT min(report_dt) AS lo, max(report_dt) AS hi FROM v),
cal AS (SELECT CAST(t.d AS DATE) AS calend_dt FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) AS t(d))
SELECT calend_dt, CAST(weekofyear(calend_dt) AS INTEGER) AS iso_week,
       CAST(floor((calend_dt - DATE '2021-01-03') / 7) + 1 AS INTEGER) AS week_num
FROM cal
