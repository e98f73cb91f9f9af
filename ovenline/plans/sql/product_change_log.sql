-- Every change envelope flattened, with a delete flag.
SELECT msg_offset, key_id, op, after IS NULL AS is_delete, make_timestamp(ts_ms * 1000) AS change_time,
       after.id AS id, after.name AS name, after.description AS description, after.category AS category,
       after.price AS price, after.image AS image
FROM product_changes
