-- Interactions per week and channel, those loaded from the following Monday on, and the largest delay.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT report_dt, channel, CAST(count(*) AS BIGINT) AS interactions,
       CAST(count(CASE WHEN loaded_at >= CAST(report_dt + 1 AS TIMESTAMP) THEN 1 END) AS BIGINT) AS late_interactions,
       CAST(max(floor(epoch(loaded_at - started_at) / 86400)) AS BIGINT) AS max_delay_days
FROM v GROUP BY report_dt, channel
