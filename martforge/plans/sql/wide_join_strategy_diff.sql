-- Keys (non-NULL date) in main and p5 but absent from p4, with p5's row count.
WITH k AS (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)
SELECT k.user_id, k.object_id, k.report_dt, count(*) AS p5_rows
FROM k JOIN pair_features_p5 c ON c.user_id = k.user_id AND c.object_id = k.object_id AND c.report_dt = k.report_dt
WHERE NOT EXISTS (SELECT 1 FROM pair_features_p4 b
                  WHERE b.user_id = k.user_id AND b.object_id = k.object_id AND b.report_dt = k.report_dt)
GROUP BY k.user_id, k.object_id, k.report_dt
