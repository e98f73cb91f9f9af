-- The first status record of every order.
SELECT id, 'PLACED_ORDER' AS status, ts AS updated_at FROM (<<order_ingest>>)
