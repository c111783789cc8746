-- Calls started before the run date 2026-12-01, summarised per pair.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT user_id, object_id, max(started_at) AS last_call_dttm,
       CAST(DATE '2026-12-01' - CAST(max(started_at) AS DATE) AS INTEGER) AS days_since_call,
       CAST(count(CASE WHEN started_at >= TIMESTAMP '2026-09-02 00:00:00' THEN 1 END) AS BIGINT) AS calls_90d,
       CAST(count(*) AS BIGINT) AS calls_total
FROM v WHERE channel = 'call' AND started_at < TIMESTAMP '2026-12-01 00:00:00'
GROUP BY user_id, object_id
