WITH meetings AS (
  SELECT DISTINCT unnest([user_id, object_id]) AS employee_id, started_at AS s, started_at + to_seconds(duration_sec) AS e
  FROM interactions
  WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND started_at IS NOT NULL AND lower(trim(channel)) = 'meeting' AND duration_sec > 0
),
moments AS (
  SELECT employee_id, s AS moment FROM meetings UNION SELECT employee_id, e FROM meetings
),
stretches AS (
  SELECT employee_id, moment, lead(moment) OVER (PARTITION BY employee_id ORDER BY moment) AS until FROM moments
),
running AS (
  SELECT t.employee_id, epoch_us(t.until) - epoch_us(t.moment) AS time, count(*) AS n
  FROM stretches t JOIN meetings m ON m.employee_id = t.employee_id AND m.s <= t.moment AND m.e > t.moment
  GROUP BY t.employee_id, t.moment, t.until
)
SELECT employee_id, (SELECT count(*) FROM meetings m WHERE m.employee_id = r.employee_id) AS meetings,
  max(n) AS peak_meetings, coalesce(sum(time) FILTER (n > 1), 0) / sum(time) AS double_booked_share
FROM running r GROUP BY employee_id
