-- The clean interaction table: distinct rows with user, object and start, channel normalised, week added.
SELECT DISTINCT interaction_id, user_id, object_id, lower(trim(channel)) AS channel, started_at, duration_sec, topic,
       loaded_at, CAST(started_at AS DATE) + CAST((7 - dayofweek(started_at)) % 7 AS INTEGER) AS report_dt
FROM interactions
WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL
