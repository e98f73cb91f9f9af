-- Stated order total against its own lines and against catalogue prices at order time.
WITH orders AS (<<order_ingest>>), raw AS MATERIALIZED (
  SELECT o.id, o.ts, json_extract(f.payload, '$.items') AS items
  FROM orders o JOIN order_feed f ON f.msg_offset = o.msg_offset
), lines AS (
  SELECT r.id AS order_id, r.ts, (t.i - 1)::INTEGER AS line_no,
         try_cast(json_extract_string(t.x, '$.productId') AS BIGINT) AS product_id,
         try_cast(json_extract_string(t.x, '$.quantity') AS INTEGER) AS quantity,
         round(try_cast(json_extract_string(t.x, '$.price') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS line_price
  FROM raw r, unnest(json_extract(r.items, '$[*]')) WITH ORDINALITY AS t(x, i)
  WHERE json_type(r.items) = 'ARRAY'
), v AS (
  SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to, after
  FROM (
    SELECT key_id AS product_id, ts_ms, op, after,
           lead(ts_ms) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_ts
    FROM (SELECT key_id, op, after, coalesce(ts_ms, epoch_ms(first.t)) AS ts_ms, first.o AS msg_offset
        FROM (SELECT key_id, op, ts_ms, before, after, min({'t': msg_time, 'o': msg_offset}) AS first
              FROM product_changes WHERE op IN ('r', 'c', 'u', 'd')
              GROUP BY key_id, op, ts_ms, before, after))
  ) WHERE op IN ('r', 'c', 'u')
), priced AS (
  SELECT l.order_id, l.quantity * l.line_price AS line_amt,
         l.quantity::DECIMAL(18,0) * CAST(v.after.price AS DECIMAL(20,6)) AS cat_amt
  FROM lines l LEFT JOIN v ON v.product_id = l.product_id AND v.valid_from <= l.ts
                          AND (v.valid_to IS NULL OR l.ts < v.valid_to)
), per_order AS (
  SELECT order_id,
         CASE WHEN count(line_amt) = count(*) THEN round(sum(line_amt), 2)::DECIMAL(18,2) END AS line_total,
         CASE WHEN count(cat_amt) = count(*) THEN round(sum(cat_amt), 2)::DECIMAL(18,2) END AS catalogue_total
  FROM priced GROUP BY order_id
), out AS (
  SELECT o.id, o.price,
         CASE WHEN p.order_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.line_total END AS line_total,
         CASE WHEN p.order_id IS NULL THEN 0::DECIMAL(18,2) ELSE p.catalogue_total END AS catalogue_total
  FROM orders o LEFT JOIN per_order p ON p.order_id = o.id
)
SELECT id, price, line_total, catalogue_total, price = line_total AS price_matches_lines,
       line_total = catalogue_total AS lines_match_catalogue
FROM out
