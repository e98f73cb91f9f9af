-- Status versions joined to their orders within two hours, latest version flagged.
WITH orders AS (
<<order_ingest>>
), st AS (
  SELECT coalesce(order_id, msg_key) AS id, upper(trim(status)) AS status,
         CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN date_trunc('millisecond', try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP)) END AS ts,
         msg_offset
  FROM status_feed
), versions AS (
  SELECT id, status, ts, min(msg_offset) AS seq FROM st
  WHERE status IN ('PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED', 'OUT_FOR_DELIVERY', 'DELIVERED')
    AND ts IS NOT NULL
  GROUP BY id, status, ts
), hist AS (
  SELECT v.id, o.user_id, v.status, o.price, v.ts, v.seq, CAST(v.ts AS DATE) AS dt
  FROM versions v JOIN orders o ON o.id = v.id
   AND v.ts BETWEEN o.ts - INTERVAL 2 HOUR AND o.ts + INTERVAL 2 HOUR
)
SELECT id, user_id, status, price, ts, seq, dt,
       row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AS is_current
FROM hist
