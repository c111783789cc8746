WITH meetings AS (
  SELECT DISTINCT interaction_id, user_id, object_id, loaded_at, CAST(started_at AS DATE) + CAST((7 - isodow(started_at)) % 7 AS INTEGER) AS week
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL AND lower(trim(channel)) = 'meeting'
),
refreshes AS (
  SELECT *, week + 7 * later AS calend_dt FROM meetings, (SELECT unnest([0, 1, 2, 3]) AS later)
)
SELECT user_id, object_id, calend_dt, nullif(count(*) FILTER (later = 0), 0) AS num_meetings, count(*) AS sum_num_meetings
FROM refreshes
WHERE loaded_at < calend_dt + 1 AND calend_dt < DATE '2026-12-01'
GROUP BY ALL
