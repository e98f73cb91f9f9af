-- Readable orders of the older producer that the orders table lacks, the earliest arrival of each.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN date_trunc('millisecond', try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP)) END AS ts,
         CASE WHEN isfinite(total) THEN total::DECIMAL(24,10) END AS amount
  FROM legacy_order_feed
), w AS (
  SELECT * FROM l WHERE ts IS NOT NULL AND order_id NOT IN (SELECT id FROM (<<order_ingest>>))
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_time, msg_offset) = 1
)
SELECT w.order_id AS id, w.user_id, w.ts, round(amount, 2)::DECIMAL(18,2) AS price,
       [{'product_id': w.product_id::VARCHAR, 'quantity': w.quantity,
         'price': CASE WHEN w.quantity <> 0 THEN round(amount / w.quantity, 2)::DECIMAL(18,2) END}] AS items,
       1 AS products_ordered, w.quantity AS total_quantity, u.lat AS delivery_lat, u.lon AS delivery_lon,
       CAST(w.ts AS DATE) AS dt, w.msg_offset
FROM w LEFT JOIN shop_users u ON u.id = w.user_id
