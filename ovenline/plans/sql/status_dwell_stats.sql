-- Time in the current status: exact rank percentiles, element floor(n * p / 100).
WITH cur AS (
  SELECT id, status, ts FROM (<<current_order_state>>)
  WHERE status NOT IN ('DELIVERED', 'OUT_FOR_DELIVERY')
), ages AS (
  SELECT status, (epoch_ms(TIMESTAMP '2026-05-05 14:30:00') - epoch_ms(ts)) / 1000.0 AS age,
         row_number() OVER (PARTITION BY status ORDER BY (epoch_ms(TIMESTAMP '2026-05-05 14:30:00') - epoch_ms(ts))) - 1 AS r,
         count(*) OVER (PARTITION BY status) AS n
  FROM cur
)
SELECT status, min(age) AS min,
       max(CASE WHEN r = floor(n * 50 / 100) THEN age END) AS percentile50,
       avg(age) AS avg,
       max(CASE WHEN r = floor(n * 75 / 100) THEN age END) AS percentile75,
       max(CASE WHEN r = floor(n * 90 / 100) THEN age END) AS percentile90,
       max(CASE WHEN r = floor(n * 99 / 100) THEN age END) AS percentile99,
       max(age) AS max
FROM ages GROUP BY status
