WITH meetings AS (
  SELECT DISTINCT interaction_id, user_id, object_id, loaded_at, CAST(started_at AS DATE) + CAST((7 - isodow(started_at)) % 7 AS INTEGER) AS week
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL AND lower(trim(channel)) = 'meeting'
),
refreshes AS (
  SELECT CAST(unnest(generate_series((SELECT min(week) + 1 FROM meetings), DATE '2026-12-01', INTERVAL 7 DAY)) AS DATE) AS refresh
),
facts AS (
  SELECT refresh, user_id, object_id, week, count(*) AS n FROM meetings JOIN refreshes ON loaded_at < refresh AND week < refresh GROUP BY ALL
),
grid AS (
  SELECT refresh, user_id, object_id, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM facts GROUP BY refresh, user_id, object_id
),
marts AS (
  SELECT *, sum(n) OVER (PARTITION BY refresh, user_id, object_id ORDER BY week ROWS 3 PRECEDING) AS total
  FROM grid LEFT JOIN facts USING (refresh, user_id, object_id, week)
),
steps AS (
  SELECT *, lag(refresh) OVER w IS NULL OR n IS DISTINCT FROM lag(n) OVER w OR total IS DISTINCT FROM lag(total) OVER w AS changed
  FROM marts WINDOW w AS (PARTITION BY user_id, object_id, week ORDER BY refresh)
)
SELECT user_id, object_id, week AS calend_dt, n AS num_meetings, CAST(total AS BIGINT) AS sum_num_meetings,
  CAST(max(refresh) FILTER (changed) OVER (PARTITION BY user_id, object_id, week) AS TIMESTAMP) AS t_changed_dttm
FROM steps
QUALIFY refresh = (SELECT max(refresh) FROM refreshes)
