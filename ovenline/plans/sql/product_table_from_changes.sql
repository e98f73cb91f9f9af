-- The product table at 14:30 UTC by arrival order; deletes remove, tombstones are skipped.
SELECT coalesce(after.id, key_id) AS id, after.name AS name, after.description AS description,
       after.category AS category, after.price AS price, after.image AS image,
       try_cast(replace(replace(after.created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
       make_timestamp(after.updated_at * 1000) AS updated_at, msg_offset AS last_offset
FROM (
  SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY msg_time DESC, msg_offset DESC) AS rn
  FROM product_changes WHERE msg_time <= TIMESTAMP '2026-05-05 14:30:00' AND op IS NOT NULL
) WHERE rn = 1 AND op <> 'd'
