-- Lines of orders up to 14:30 UTC joined with the product table as it stands then.
WITH orders AS (SELECT * FROM (<<order_ingest>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'), raw AS MATERIALIZED (
  SELECT o.id, o.ts, json_extract(f.payload, '$.items') AS items
  FROM orders o JOIN order_feed f ON f.msg_offset = o.msg_offset
), lines AS (
  SELECT r.id AS order_id, r.ts, (t.i - 1)::INTEGER AS line_no,
         try_cast(json_extract_string(t.x, '$.productId') AS BIGINT) AS product_id,
         try_cast(json_extract_string(t.x, '$.quantity') AS INTEGER) AS quantity,
         round(try_cast(json_extract_string(t.x, '$.price') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS line_price
  FROM raw r, unnest(json_extract(r.items, '$[*]')) WITH ORDINALITY AS t(x, i)
  WHERE json_type(r.items) = 'ARRAY'
), p AS (<<product_table_from_changes>>)
SELECT l.order_id, l.line_no, l.ts, p.id AS product_id, p.name AS product_name, p.category AS product_category,
       p.image AS product_image, p.price AS product_price, l.quantity
FROM lines l JOIN p ON p.id = l.product_id
