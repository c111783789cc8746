-- Per course with usable reviews: counts, rows the mart keeps, catalog presence, branch and cap.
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
recent AS (SELECT *, review_dttm >= DATE '2026-12-01' - INTERVAL 150 DAY AS is_recent FROM u),
agg AS (
  SELECT object_id, count(*) AS usable, count(CASE WHEN is_meaningful_review = 1 THEN 1 END) AS meaningful,
         count(CASE WHEN is_meaningful_review = 1 AND is_recent THEN 1 END) AS recent_meaningful,
         bool_or(is_meaningful_review = 1 AND is_recent AND rn_2 > 500) AS recent_over_cap,
         bool_or(is_meaningful_review = 1 AND rn_2 > 500) AS any_over_cap
  FROM recent GROUP BY object_id
),
br AS (
  SELECT *, CASE WHEN usable < 10 THEN 'under_10_usable' WHEN meaningful < 10 THEN 'under_10_meaningful'
                 WHEN recent_meaningful >= 10 THEN 'recent' ELSE 'fallback' END AS branch
  FROM agg
),
kept AS (
  SELECT object_id, count(*) AS kept FROM recent r
  WHERE r.rn_2 <= 500
    AND r.object_id IN (SELECT object_id FROM br WHERE branch IN ('recent', 'fallback'))
    AND (coalesce(r.is_recent, false) OR r.object_id IN (SELECT object_id FROM br WHERE branch = 'fallback'))
  GROUP BY object_id
)
SELECT br.object_id, br.usable, br.meaningful, br.recent_meaningful, coalesce(kept.kept, 0) AS kept,
       br.object_id IN (SELECT object_id FROM courses) AS in_catalog, br.branch,
       (br.branch = 'recent' AND coalesce(br.recent_over_cap, false))
         OR (br.branch = 'fallback' AND coalesce(br.any_over_cap, false)) AS capped
FROM br LEFT JOIN kept ON kept.object_id = br.object_id
