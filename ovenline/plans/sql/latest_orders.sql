-- The ten newest orders up to 14:30 UTC.
SELECT row_number() OVER (ORDER BY ts DESC, id DESC)::INTEGER AS rank, id,
       strftime(ts, '%H:%M:%S:%g') AS date_time, price::DOUBLE AS price, user_id,
       products_ordered::BIGINT AS products_ordered, total_quantity::BIGINT AS total_quantity
FROM (<<order_ingest>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
ORDER BY ts DESC, id DESC LIMIT 10
