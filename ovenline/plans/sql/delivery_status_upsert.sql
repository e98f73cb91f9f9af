-- Courier fixes with parseable time and coordinates (not 0,0), copies merged, latest per order flagged.
WITH fixes AS (
  SELECT order_id AS id, try_cast(delivery_lat AS DOUBLE) AS lat, try_cast(delivery_lon AS DOUBLE) AS lon,
         status, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN date_trunc('millisecond', try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP)) END AS ts, msg_offset
  FROM position_feed
), kept AS (
  SELECT id, lat, lon, status, ts, min(msg_offset) AS seq FROM fixes
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  GROUP BY id, ts, lat, lon, status
)
SELECT id, lat AS delivery_lat, lon AS delivery_lon, status, {'lon': lon, 'lat': lat} AS location, ts, seq,
       CAST(ts AS DATE) AS dt,
       row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AS is_current
FROM kept
