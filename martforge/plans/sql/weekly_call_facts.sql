-- Latest call start and number of contacts per pair and week with any contact.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT user_id, object_id, report_dt,
       max(CASE WHEN channel = 'call' THEN started_at END) AS max_call_dttm,
       CAST(count(*) AS BIGINT) AS num_interactions
FROM v GROUP BY user_id, object_id, report_dt
