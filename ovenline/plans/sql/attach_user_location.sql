-- Each order with its customer's home coordinates.
SELECT o.id, o.user_id, o.delivery_lat, o.delivery_lon, u.lat AS user_lat, u.lon AS user_lon, u.id IS NOT NULL AS known_user
FROM (<<order_ingest>>) o LEFT JOIN shop_users u ON u.id = o.user_id
