-- Latest courier position up to 14:30 UTC for every order, the shop's position when none.
WITH last AS (
  SELECT id, delivery_lat, delivery_lon, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
    FROM (<<delivery_status_upsert>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
  ) WHERE rn = 1
)
SELECT o.id AS order_id, coalesce(l.delivery_lat, 12.978268132410502) AS delivery_lat,
       coalesce(l.delivery_lon, 77.59408889388118) AS delivery_lon, l.ts, l.id IS NOT NULL AS has_position
FROM (<<order_ingest>>) o LEFT JOIN last l ON l.id = o.id
