-- Orders per status at every minute boundary of the two days from 2026-05-04 00:00 UTC.
WITH h AS (
  SELECT id, status, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next_ts
  FROM (<<orders_enriched_upsert>>)
), spans AS (
  SELECT status, greatest(date_trunc('minute', ts) + CASE WHEN date_trunc('minute', ts) = ts THEN INTERVAL 0 MINUTE
                                                          ELSE INTERVAL 1 MINUTE END,
                          TIMESTAMP '2026-05-04 00:01:00') AS first_t,
         least(coalesce(next_ts - INTERVAL 1 MICROSECOND, TIMESTAMP '2026-05-06 00:00:00'),
               TIMESTAMP '2026-05-06 00:00:00') AS last_t
  FROM h
)
SELECT t AS minute_end, status, count(*)::BIGINT AS orders
FROM spans, unnest(generate_series(first_t, last_t, INTERVAL 1 MINUTE)) AS g(t)
WHERE first_t <= last_t
GROUP BY t, status
