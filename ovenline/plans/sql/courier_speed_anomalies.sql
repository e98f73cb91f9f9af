-- Consecutive courier fixes implying more than 200 km/h.
WITH p AS (
  SELECT id, delivery_lat AS lat1, delivery_lon AS lon1, ts AS ts1,
         lead(delivery_lat) OVER w AS lat2, lead(delivery_lon) OVER w AS lon2, lead(ts) OVER w AS ts2
  FROM (<<delivery_status_upsert>>) WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
), d AS (
  SELECT id, ts1 AS from_ts, ts2 AS to_ts, 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(lat2 - lat1) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))) AS distance_m,
         (epoch_ms(ts2) - epoch_ms(ts1)) / 1000.0 AS gap_s
  FROM p WHERE ts2 IS NOT NULL
)
SELECT id, from_ts, to_ts, distance_m, distance_m / gap_s * 3.6 AS speed_kmh
FROM d WHERE gap_s > 0 AND distance_m / gap_s * 3.6 > 200
