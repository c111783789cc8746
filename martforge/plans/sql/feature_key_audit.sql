-- Per feature table: row and key counts, date checks and keys missing against main.
SELECT 'pair_features_main' AS table_name,
       (SELECT count(*) FROM pair_features_main) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT user_id, object_id, report_dt FROM pair_features_main GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM pair_features_main WHERE report_dt IS NULL) AS null_date_rows,
       (SELECT count(*) FROM pair_features_main WHERE report_dt IS NOT NULL AND report_dt <> CAST(CAST(report_dt AS DATE) AS TIMESTAMP)) AS non_midnight_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)) AS not_in_main,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)) AS main_missing
UNION ALL
SELECT 'pair_features_p3' AS table_name,
       (SELECT count(*) FROM pair_features_p3) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p3)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT user_id, object_id, report_dt FROM pair_features_p3 GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM pair_features_p3 WHERE report_dt IS NULL) AS null_date_rows,
       (SELECT count(*) FROM pair_features_p3 WHERE report_dt IS NOT NULL AND report_dt <> CAST(CAST(report_dt AS DATE) AS TIMESTAMP)) AS non_midnight_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p3 WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)) AS not_in_main,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p3 WHERE report_dt IS NOT NULL)) AS main_missing
UNION ALL
SELECT 'pair_features_p4' AS table_name,
       (SELECT count(*) FROM pair_features_p4) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p4)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT user_id, object_id, report_dt FROM pair_features_p4 GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM pair_features_p4 WHERE report_dt IS NULL) AS null_date_rows,
       (SELECT count(*) FROM pair_features_p4 WHERE report_dt IS NOT NULL AND report_dt <> CAST(CAST(report_dt AS DATE) AS TIMESTAMP)) AS non_midnight_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p4 WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)) AS not_in_main,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p4 WHERE report_dt IS NOT NULL)) AS main_missing
UNION ALL
SELECT 'pair_features_p5' AS table_name,
       (SELECT count(*) FROM pair_features_p5) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p5)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT user_id, object_id, report_dt FROM pair_features_p5 GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM pair_features_p5 WHERE report_dt IS NULL) AS null_date_rows,
       (SELECT count(*) FROM pair_features_p5 WHERE report_dt IS NOT NULL AND report_dt <> CAST(CAST(report_dt AS DATE) AS TIMESTAMP)) AS non_midnight_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p5 WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL)) AS not_in_main,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_main WHERE report_dt IS NOT NULL EXCEPT SELECT DISTINCT user_id, object_id, report_dt FROM pair_features_p5 WHERE report_dt IS NOT NULL)) AS main_missing
