-- Reviews whose time text is NULL or not a real yyyy-MM-dd HH:mm:ss time.
SELECT response_id, response_date, object_id,
       CASE WHEN response_date IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM responses
WHERE response_date IS NULL
   OR NOT regexp_full_match(response_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(response_date, '%Y-%m-%d %H:%M:%S') IS NULL
