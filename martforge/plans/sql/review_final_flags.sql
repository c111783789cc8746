-- The fallback: every row is included when its course has under 10 recent meaningful reviews.
WITH r AS (
  SELECT *,
         CASE WHEN regexp_full_match(response_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(response_date, '%Y-%m-%d %H:%M:%S') END AS review_dttm,
         CAST(length(comment) AS INTEGER) AS comment_length
  FROM responses
),
u AS (
  SELECT response_id, response_date, review_dttm, object_id, event_form, event_id, event_name, event_start_date,
         event_finish_date, person_fullname, person_id, comment, general_impression, practical_applicability,
         negative_tags, positive_tags, recomend, likes, dislikes,
         row_number() OVER w AS rn,
         CASE WHEN comment_length >= 50 THEN count(CASE WHEN comment_length >= 50 THEN 1 END) OVER w ELSE 0 END AS rn_2,
         count(*) OVER (PARTITION BY object_id) AS total_responses,
         CAST(CASE WHEN comment_length >= 50 THEN 1 ELSE 0 END AS TINYINT) AS is_meaningful_review,
         comment_length
  FROM r
  WHERE object_id IS NOT NULL AND comment IS NOT NULL AND comment_length > 6
  WINDOW w AS (PARTITION BY object_id ORDER BY review_dttm DESC NULLS FIRST, response_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rf AS (
  SELECT *, CAST(CASE WHEN rn_2 <= 500 AND review_dttm >= DATE '2026-12-01' - INTERVAL 150 DAY THEN 1 ELSE 0 END AS TINYINT) AS include_flag
  FROM u WHERE total_responses >= 10
),
ff AS (
  SELECT *,
         CAST(sum(is_meaningful_review) OVER (PARTITION BY object_id) AS BIGINT) AS total_meaningful_review,
         count(CASE WHEN is_meaningful_review = 1 AND review_dttm >= DATE '2026-12-01' - INTERVAL 150 DAY THEN 1 END)
           OVER (PARTITION BY object_id) AS recent_meaningful
  FROM rf
),
fin AS (
  SELECT *, CAST(CASE WHEN include_flag = 0 AND recent_meaningful < 10 THEN 1 ELSE include_flag END AS TINYINT) AS final_include_flag
  FROM ff
)
SELECT * FROM fin
