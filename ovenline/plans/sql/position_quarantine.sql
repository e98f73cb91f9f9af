-- Courier position records the delivery status history leaves out, with the first reason.
WITH typed AS (
  SELECT msg_offset, order_id, updated_at, delivery_lat, delivery_lon, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN date_trunc('millisecond', try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP)) END AS ts,
         CASE WHEN regexp_full_match(delivery_lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(delivery_lat AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(delivery_lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(delivery_lon AS DOUBLE) END AS lon
  FROM position_feed
), classified AS (
  SELECT msg_offset, order_id, updated_at, delivery_lat, delivery_lon,
         CASE WHEN ts IS NULL THEN 'bad_time' WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates'
              WHEN lat = 0 AND lon = 0 THEN 'null_island' END AS reason
  FROM typed
)
SELECT * FROM classified WHERE reason IS NOT NULL
