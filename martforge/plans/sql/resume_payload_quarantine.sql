-- Fetches whose payload is not one valid JSON object.
SELECT fetch_id, resume_id, fetched_at, CAST(length(payload) AS INTEGER) AS payload_chars
FROM resume_payloads
WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
