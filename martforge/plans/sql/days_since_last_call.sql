-- Running maximum and last non-NULL call time per pair, and days from their dates to the week.
WITH v AS (
  SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at,
         duration_sec, loaded_at,
         CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
),
c AS (SELECT user_id, object_id, report_dt, max(CASE WHEN channel = 'call' THEN started_at END) AS max_call_dttm
      FROM v GROUP BY user_id, object_id, report_dt),
r AS (SELECT *,
        max(max_call_dttm) OVER w AS last_call_max,
        last_value(max_call_dttm IGNORE NULLS) OVER w AS last_call_last
      FROM c
      WINDOW w AS (PARTITION BY user_id, object_id ORDER BY report_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, object_id, report_dt, max_call_dttm,
       last_call_max, CAST(report_dt - CAST(last_call_max AS DATE) AS INTEGER) AS days_since_call_max,
       last_call_last, CAST(report_dt - CAST(last_call_last AS DATE) AS INTEGER) AS days_since_call_last
FROM r
