-- Distinct interactions missing user, object or start, with the first missing field and the copy count.
SELECT interaction_id,
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN object_id IS NULL THEN 'null_object_id'
            ELSE 'null_started_at' END AS reason,
       CAST(count(*) AS BIGINT) AS copies, loaded_at
FROM interactions
WHERE user_id IS NULL OR object_id IS NULL OR started_at IS NULL
GROUP BY interaction_id, user_id, object_id, started_at, loaded_at
