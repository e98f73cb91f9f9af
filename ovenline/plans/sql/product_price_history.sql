-- Version ranges per product in change-time order; copies start no version.
WITH ev AS (
  SELECT key_id AS product_id, ts_ms, op, after,
         lead(ts_ms) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_ts,
         lead(op) OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset) AS next_op
  FROM (SELECT key_id, op, after, coalesce(ts_ms, epoch_ms(first.t)) AS ts_ms, first.o AS msg_offset
        FROM (SELECT key_id, op, ts_ms, before, after, min({'t': msg_time, 'o': msg_offset}) AS first
              FROM product_changes WHERE op IN ('r', 'c', 'u', 'd')
              GROUP BY key_id, op, ts_ms, before, after))
)
SELECT product_id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to,
       after.name AS name, after.category AS category, after.price AS price,
       coalesce(next_op = 'd', false) AS ended_by_delete
FROM ev WHERE op IN ('r', 'c', 'u')
