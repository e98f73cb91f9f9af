-- Valid, deduplicated orders: earliest arrival per id wins.
WITH parsed AS (
  SELECT msg_offset, msg_time, payload,
         payload->>'id' AS id,
         payload->>'createdAt' AS created_text,
         payload->>'userId' AS user_text,
         payload->>'price' AS price_text,
         json_extract(payload, '$.items') AS items,
         payload->>'deliveryLat' AS lat_text,
         payload->>'deliveryLon' AS lon_text
  FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN date_trunc('millisecond', try_cast(replace(created_text, 'T', ' ') AS TIMESTAMP)) END AS ts,
         CASE WHEN regexp_full_match(user_text, '-?[0-9]+') THEN try_cast(user_text AS BIGINT) END AS user_id
  FROM parsed
), valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_offset) AS rn
  FROM typed WHERE id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT id, user_id, ts,
       round(try_cast(price_text AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS price,
       CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END::INTEGER AS products_ordered,
       try_cast(coalesce((SELECT sum(try_cast(json_extract_string(x, '$.quantity') AS INTEGER))
                 FROM unnest(CASE WHEN json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]') END) AS t(x)), 0) AS INTEGER)
         AS total_quantity,
       try_cast(lat_text AS DOUBLE) AS delivery_lat,
       try_cast(lon_text AS DOUBLE) AS delivery_lon,
       CAST(ts AS DATE) AS dt,
       msg_offset
FROM valid WHERE rn = 1
