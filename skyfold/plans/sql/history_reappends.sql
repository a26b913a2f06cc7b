SELECT obs_id, CAST(count(*) AS BIGINT) AS appends, min(inserted_at) AS first_inserted_at,
       max(inserted_at) AS last_inserted_at
FROM obs_history GROUP BY obs_id HAVING count(*) >= 2
