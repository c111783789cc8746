-- Per course with usable reviews: usable reviews and snapshot rows, each as a share of all courses.
WITH u AS (
  SELECT object_id, count(*) AS usable FROM responses
  WHERE object_id IS NOT NULL AND comment IS NOT NULL AND length(comment) > 6 GROUP BY object_id
),
r AS (
  SELECT *,
         CASE WHEN regexp_full_match(response_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(response_date, '%Y-%m-%d %H:%M:%S') END AS review_dttm,
         length(comment) AS comment_length
  FROM responses WHERE object_id IS NOT NULL AND comment IS NOT NULL AND length(comment) > 6
),
k AS (
  SELECT *,
         CASE WHEN comment_length >= 50 THEN count(CASE WHEN comment_length >= 50 THEN 1 END) OVER w ELSE 0 END AS rn_2,
         count(*) OVER (PARTITION BY object_id) AS total,
         count(CASE WHEN comment_length >= 50 THEN 1 END) OVER (PARTITION BY object_id) AS meaningful,
         count(CASE WHEN comment_length >= 50 AND review_dttm >= TIMESTAMP '2026-07-04 00:00:00' THEN 1 END)
           OVER (PARTITION BY object_id) AS recent_meaningful
  FROM r
  WINDOW w AS (PARTITION BY object_id ORDER BY review_dttm DESC NULLS FIRST, response_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (
  SELECT k.object_id, count(*) AS mart_rows
  FROM k JOIN courses c ON c.object_id = k.object_id
  WHERE total >= 10 AND meaningful >= 10 AND rn_2 <= 500
    AND (review_dttm >= TIMESTAMP '2026-07-04 00:00:00' OR recent_meaningful < 10)
  GROUP BY k.object_id
),
j AS (SELECT u.object_id, u.usable, coalesce(kept.mart_rows, 0) AS mart_rows FROM u LEFT JOIN kept ON kept.object_id = u.object_id)
SELECT object_id, CAST(usable AS BIGINT) AS usable, CAST(mart_rows AS BIGINT) AS mart_rows,
       usable / (SELECT sum(usable) FROM j) AS usable_share,
       CASE WHEN (SELECT sum(mart_rows) FROM j) > 0 THEN mart_rows / (SELECT sum(mart_rows) FROM j) END AS mart_share
FROM j
