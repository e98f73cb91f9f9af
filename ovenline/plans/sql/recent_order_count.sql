-- Orders created in the two minutes up to 14:30 UTC.
SELECT count(*)::BIGINT AS orders, count(*) > 0 AS has_orders
FROM (<<order_ingest>>)
WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 2 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00'
