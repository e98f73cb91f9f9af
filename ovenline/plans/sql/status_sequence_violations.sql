-- Lifecycle breaks per order: backwards steps, repeated statuses, no PLACED_ORDER, skipped ranks.
WITH h AS (
  SELECT id, status, ts, seq,
         CASE status WHEN 'PLACED_ORDER' THEN 1 WHEN 'ORDER_CONFIRMED' THEN 2 WHEN 'BEING_PREPARED' THEN 3
                     WHEN 'BEING_COOKED' THEN 4 WHEN 'OUT_FOR_DELIVERY' THEN 5 WHEN 'DELIVERED' THEN 6 END AS r
  FROM (<<orders_enriched_upsert>>)
), ordered AS (
  SELECT *, max(r) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM h
), per AS (
  SELECT id,
         bool_or(r < prior_max) AS backwards,
         count(*) > count(DISTINCT status) AS repeated,
         NOT bool_or(status = 'PLACED_ORDER') AS no_placed,
         count(DISTINCT r) < max(r) AS skipped,
         string_agg(status, '>' ORDER BY ts, seq) AS detail
  FROM ordered GROUP BY id
)
SELECT id, 'backwards' AS issue, detail FROM per WHERE backwards
UNION ALL SELECT id, 'repeated', detail FROM per WHERE repeated
UNION ALL SELECT id, 'no_placed', detail FROM per WHERE no_placed
UNION ALL SELECT id, 'skipped', detail FROM per WHERE skipped
