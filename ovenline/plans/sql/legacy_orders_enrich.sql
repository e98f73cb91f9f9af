-- Single-product orders of the older producer with the product version in force at creation.
WITH v AS (
  SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to, after
  FROM (
    SELECT key_id AS product_id, ts_ms, op, after,
           lead(ts_ms) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_ts
    FROM (SELECT key_id, op, after, coalesce(ts_ms, epoch_ms(first.t)) AS ts_ms, first.o AS msg_offset
        FROM (SELECT key_id, op, ts_ms, before, after, min({'t': msg_time, 'o': msg_offset}) AS first
              FROM product_changes WHERE op IN ('r', 'c', 'u', 'd')
              GROUP BY key_id, op, ts_ms, before, after))
  ) WHERE op IN ('r', 'c', 'u')
), l AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN date_trunc('millisecond', try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP)) END AS created FROM legacy_order_feed
)
SELECT l.msg_offset, l.order_id, l.created AS created_at, l.user_id, l.product_id, l.quantity, l.total, l.status,
       CASE WHEN v.product_id IS NOT NULL THEN {'id': v.product_id, 'name': v.after.name, 'category': v.after.category,
                                                'price': v.after.price, 'image': v.after.image} END AS product
FROM l LEFT JOIN v ON v.product_id = l.product_id AND v.valid_from <= l.created
                  AND (v.valid_to IS NULL OR l.created < v.valid_to)
