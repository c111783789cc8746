-- Catalog ratings read as plain decimals with a dot, with a status per row.
SELECT object_id, rating,
       CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(rating AS DECIMAL(28, 6)) END AS rating_nval,
       CASE WHEN rating IS NULL THEN 'null'
            WHEN regexp_full_match(rating, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(rating AS DECIMAL(28, 6)) IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status
FROM courses
