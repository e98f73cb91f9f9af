-- Order lines with the product version in force at the order time.
WITH orders AS (
<<order_ingest>>
), raw AS (
  SELECT o.id, o.ts, o.dt, json_extract(f.payload, '$.items') AS items
  FROM orders o JOIN order_feed f ON f.msg_offset = o.msg_offset
), lines AS (
  SELECT id AS order_id, ts, dt, (t.i - 1)::INTEGER AS line_no, t.x
  FROM raw, unnest(json_extract(items, '$[*]')) WITH ORDINALITY AS t(x, i)
  WHERE json_type(items) = 'ARRAY'
), ev AS (
  SELECT key_id AS product_id, ts_ms, op, after,
         lead(ts_ms) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_ts,
         lead(op) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_op
  FROM (SELECT key_id, op, after, coalesce(ts_ms, epoch_ms(first.t)) AS ts_ms, first.o AS msg_offset
        FROM (SELECT key_id, op, ts_ms, before, after, min({'t': msg_time, 'o': msg_offset}) AS first
              FROM product_changes WHERE op IN ('r', 'c', 'u', 'd')
              GROUP BY key_id, op, ts_ms, before, after))
), v AS (
  SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to, after
  FROM ev WHERE op IN ('r', 'c', 'u')
)
SELECT l.order_id, l.line_no, l.ts, l.dt, v.product_id,
       v.after.name AS product_name, v.after.category AS product_category, v.after.image AS product_image,
       v.after.price AS product_price,
       try_cast(json_extract_string(l.x, '$.quantity') AS INTEGER) AS quantity,
       round(try_cast(json_extract_string(l.x, '$.price') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS line_price
FROM lines l JOIN v
  ON v.product_id = try_cast(json_extract_string(l.x, '$.productId') AS BIGINT)
 AND v.valid_from <= l.ts AND (v.valid_to IS NULL OR l.ts < v.valid_to)
