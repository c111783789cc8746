-- Resumes fetched more than once: title and routing status of the first and latest fetch, kept when either differs.
WITH doc AS (
  SELECT resume_id, fetch_id, fetched_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS well_formed
  FROM resume_payloads
),
txt AS (
  SELECT *,
         CASE WHEN well_formed THEN json_extract_string(payload, '$.title') END AS title,
         CASE WHEN well_formed THEN array_to_string(list_filter(
           [json_extract_string(payload, '$.title')] || flatten(list_transform(
             coalesce(CAST(json_extract(payload, '$.experience') AS JSON[]), []),
             lambda e: [json_extract_string(e, '$.position'), json_extract_string(e, '$.description')])),
           lambda x: x IS NOT NULL AND x <> ''), ' ') END AS text
  FROM doc
),
cnt AS (
  SELECT *,
         length(regexp_replace(lower(coalesce(text, '')), '[^a-z]', '', 'g')) AS latin,
         length(regexp_replace(lower(coalesce(text, '')), '[^а-яё]', '', 'g')) AS cyrillic
  FROM txt
),
st AS (
  SELECT *, CASE WHEN NOT well_formed THEN 'error'
                 WHEN latin + cyrillic > 0 AND 5 * latin >= 4 * (latin + cyrillic) THEN 'flagged'
                 ELSE 'accepted' END AS status
  FROM cnt
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resume_id ORDER BY fetched_at, fetch_id) AS k_first,
            row_number() OVER (PARTITION BY resume_id ORDER BY fetched_at DESC, fetch_id DESC) AS k_last,
            count(*) OVER (PARTITION BY resume_id) AS fetches
  FROM st
),
f AS (SELECT * FROM ranked WHERE k_first = 1),
l AS (SELECT * FROM ranked WHERE k_last = 1)
SELECT f.resume_id, CAST(f.fetches AS BIGINT) AS fetches, f.title AS first_title, l.title AS latest_title,
       f.status AS first_status, l.status AS latest_status,
       f.title IS DISTINCT FROM l.title AS title_changed, f.status <> l.status AS status_changed
FROM f JOIN l ON f.resume_id = l.resume_id
WHERE f.fetches > 1 AND (f.title IS DISTINCT FROM l.title OR f.status <> l.status)
