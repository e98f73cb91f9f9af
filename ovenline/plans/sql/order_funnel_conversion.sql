-- Orders reaching each lifecycle status per shop-local (UTC+05:30) date and hour of placement.
WITH orders AS (<<order_ingest>>), placed AS (
  SELECT id, CAST(ts + INTERVAL 330 MINUTE AS DATE) AS local_date, hour(ts + INTERVAL 330 MINUTE)::INTEGER AS local_hour
  FROM orders
), groups AS (
  SELECT local_date, local_hour, count(*) AS placed FROM placed GROUP BY 1, 2
), stages(stage, status) AS (VALUES
  (1, 'PLACED_ORDER'), (2, 'ORDER_CONFIRMED'), (3, 'BEING_PREPARED'), (4, 'BEING_COOKED'),
  (5, 'OUT_FOR_DELIVERY'), (6, 'DELIVERED')
), reached AS (
  SELECT p.local_date, p.local_hour, h.status, count(DISTINCT h.id) AS n
  FROM (<<orders_enriched_upsert>>) h JOIN placed p ON p.id = h.id GROUP BY 1, 2, 3
), grid AS (
  SELECT g.local_date, g.local_hour, g.placed, s.stage, s.status, coalesce(r.n, 0)::BIGINT AS orders_reached
  FROM groups g CROSS JOIN stages s
  LEFT JOIN reached r ON r.local_date = g.local_date AND r.local_hour = g.local_hour AND r.status = s.status
)
SELECT local_date, local_hour, status, stage::INTEGER AS stage, orders_reached,
       CASE WHEN base > 0 THEN orders_reached / base END AS share_of_previous
FROM (
  SELECT *, CASE WHEN stage = 1 THEN placed
                 ELSE lag(orders_reached) OVER (PARTITION BY local_date, local_hour ORDER BY stage) END AS base
  FROM grid
)
