-- Distinct search hits with the owner id as an integer.
WITH hits AS (SELECT DISTINCT resume_id, CAST(owner_id AS BIGINT) AS owner_id, url, url_w_contacts, vacancy_code, search_status, area_id FROM search_hits)
SELECT * FROM hits
