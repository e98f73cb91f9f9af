-- Haversine length of each courier track, with fix count, time span and delivery flag.
WITH p AS (
  SELECT id, delivery_lat AS lat1, delivery_lon AS lon1, ts AS ts1,
         lead(delivery_lat) OVER w AS lat2, lead(delivery_lon) OVER w AS lon2, lead(ts) OVER w AS ts2
  FROM (<<delivery_status_upsert>>) WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
)
SELECT p.id, any_value(s.fixes) AS fixes, any_value(s.first_ts) AS first_ts, any_value(s.last_ts) AS last_ts,
       coalesce(sum(CASE WHEN lat2 IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(lat2 - lat1) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))) END), 0.0) AS distance_m, any_value(s.delivered) AS delivered
FROM p JOIN (
  SELECT id, count(*)::BIGINT AS fixes, min(ts) AS first_ts, max(ts) AS last_ts,
         coalesce(bool_or(status = 'DELIVERED'), false) AS delivered
  FROM (<<delivery_status_upsert>>) GROUP BY id
) s ON s.id = p.id
GROUP BY p.id
