-- Orders cooking for more than 60 s at 14:30 UTC, oldest first.
SELECT row_number() OVER (ORDER BY ts, id)::INTEGER AS rank, id, price::DOUBLE AS price, ts,
       (epoch_ms(TIMESTAMP '2026-05-05 14:30:00') - epoch_ms(ts)) / 1000.0 AS time_in_status
FROM (<<current_order_state>>)
WHERE status = 'BEING_COOKED' AND epoch_ms(TIMESTAMP '2026-05-05 14:30:00') - epoch_ms(ts) > 60000
