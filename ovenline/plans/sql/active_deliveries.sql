-- Orders out for delivery at 14:30 UTC with their latest courier position.
WITH cur AS (SELECT * FROM (<<current_order_state>>) WHERE status = 'OUT_FOR_DELIVERY'),
pos AS (<<delivery_position>>)
SELECT c.id, c.user_id, c.ts AS out_since, (epoch_ms(TIMESTAMP '2026-05-05 14:30:00') - epoch_ms(c.ts)) / 60000.0 AS minutes_out,
       coalesce(p.delivery_lat, 12.978268132410502) AS delivery_lat,
       coalesce(p.delivery_lon, 77.59408889388118) AS delivery_lon,
       p.ts AS position_ts, coalesce(p.has_position, false) AS has_position
FROM cur c LEFT JOIN pos p ON p.order_id = c.id
