-- Orders rejected for their creation time, dated by their first PLACED_ORDER status; earliest arrival per id.
WITH orders AS (
<<order_ingest>>
), rejected AS (
<<order_quarantine>>
), undated AS (
  SELECT msg_offset, msg_time, payload, payload->>'id' AS id, json_extract(payload, '$.items') AS items,
         CASE WHEN regexp_full_match(payload->>'userId', '-?[0-9]+') THEN try_cast(payload->>'userId' AS BIGINT) END AS user_id
  FROM rejected WHERE reason = 'bad_created_at'
), first AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_offset) AS rn
  FROM undated WHERE user_id IS NOT NULL AND id NOT IN (SELECT id FROM orders)
), placed AS (
  SELECT coalesce(order_id, msg_key) AS id, min(date_trunc('millisecond', try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP))) AS ts
  FROM status_feed
  WHERE upper(trim(status)) = 'PLACED_ORDER'
    AND regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  GROUP BY 1
)
SELECT f.id, f.user_id, p.ts,
       round(try_cast(payload->>'price' AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS price,
       CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END::INTEGER AS products_ordered,
       try_cast(payload->>'deliveryLat' AS DOUBLE) AS delivery_lat, try_cast(payload->>'deliveryLon' AS DOUBLE) AS delivery_lon,
       CAST(p.ts AS DATE) AS dt, f.msg_offset
FROM first f JOIN placed p ON p.id = f.id
WHERE rn = 1 AND p.ts IS NOT NULL
