-- Reviewed courses missing from the catalog, and catalog ids listed more than once.
WITH r AS (SELECT object_id, count(*) AS review_rows FROM responses WHERE object_id IS NOT NULL GROUP BY object_id),
c AS (SELECT object_id, count(*) AS catalog_rows FROM courses GROUP BY object_id),
d AS (SELECT object_id, count(*) AS variants FROM (SELECT DISTINCT * FROM courses) GROUP BY object_id),
ids AS (SELECT object_id FROM r UNION SELECT object_id FROM c)
SELECT ids.object_id, CAST(coalesce(r.review_rows, 0) AS BIGINT) AS review_rows,
       CAST(coalesce(c.catalog_rows, 0) AS BIGINT) AS catalog_rows,
       coalesce(c.catalog_rows, 0) >= 2 AND d.variants = 1 AS exact_copies
FROM ids LEFT JOIN r ON r.object_id = ids.object_id LEFT JOIN c ON c.object_id = ids.object_id
LEFT JOIN d ON d.object_id = ids.object_id
WHERE (coalesce(r.review_rows, 0) > 0 AND coalesce(c.catalog_rows, 0) = 0) OR coalesce(c.catalog_rows, 0) > 1
