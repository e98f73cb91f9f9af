-- Distinct status records that give no status version, with the first reason that applies.
WITH orders AS (<<order_ingest>>), rec AS (
  SELECT msg_offset, any_value(msg_key) AS msg_key, any_value(order_id) AS order_id, any_value(status) AS status,
         any_value(updated_at) AS updated_at
  FROM status_feed GROUP BY msg_offset
), typed AS (
  SELECT *, coalesce(order_id, msg_key) AS id, upper(trim(status)) AS st, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN date_trunc('millisecond', try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP)) END AS ts FROM rec
), classified AS (
  SELECT t.msg_offset, t.msg_key, t.order_id, t.status, t.updated_at,
         CASE WHEN t.st IS NULL OR t.st NOT IN ('PLACED_ORDER', 'ORDER_CONFIRMED', 'BEING_PREPARED', 'BEING_COOKED',
                                                'OUT_FOR_DELIVERY', 'DELIVERED') THEN 'bad_status'
              WHEN t.ts IS NULL THEN 'bad_time'
              WHEN o.id IS NULL THEN 'no_order'
              WHEN abs(epoch_ms(t.ts) - epoch_ms(o.ts)) > 7200000 THEN 'outside_window' END AS reason
  FROM typed t LEFT JOIN orders o ON o.id = t.id
)
SELECT * FROM classified WHERE reason IS NOT NULL
