-- Placement-to-delivery seconds per shop-local (UTC+05:30) date and hour of placement.
WITH d AS (
  SELECT o.ts AS placed, (epoch_ms(min(h.ts)) - epoch_ms(o.ts)) / 1000.0 AS duration
  FROM (<<orders_enriched_upsert>>) h JOIN (<<order_ingest>>) o ON o.id = h.id
  WHERE h.status = 'DELIVERED' GROUP BY o.id, o.ts
), g AS (
  SELECT CAST(placed + INTERVAL 330 MINUTE AS DATE) AS local_date, hour(placed + INTERVAL 330 MINUTE)::INTEGER AS local_hour,
         duration,
         row_number() OVER (PARTITION BY 1, 2 ORDER BY duration) - 1 AS r
  FROM d
), n AS (
  SELECT *, count(*) OVER (PARTITION BY local_date, local_hour) AS n FROM (
    SELECT local_date, local_hour, duration,
           row_number() OVER (PARTITION BY local_date, local_hour ORDER BY duration) - 1 AS r FROM g)
)
SELECT local_date, local_hour, count(*)::BIGINT AS orders, avg(duration) AS avg_seconds,
       max(CASE WHEN r = floor(n * 50 / 100) THEN duration END) AS p50_seconds,
       max(CASE WHEN r = floor(n * 90 / 100) THEN duration END) AS p90_seconds,
       max(duration) AS max_seconds
FROM n GROUP BY local_date, local_hour
