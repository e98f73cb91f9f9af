-- One nested row per order: statuses (50 newest), lines (first 20) and current courier fix.
WITH orders AS (<<order_ingest>>), h AS (
  SELECT id, list({'ts': ts, 'status': status} ORDER BY ts DESC, seq DESC) AS statuses FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM (<<orders_enriched_upsert>>)
  ) WHERE rn <= 50 GROUP BY id
), p AS (
  SELECT order_id, list({'product': product_name, 'price': product_price, 'image': product_image, 'quantity': quantity}
                        ORDER BY line_no) AS products FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM (<<order_items_enrich>>)
  ) WHERE rn <= 20 GROUP BY order_id
), d AS (
  SELECT id, {'delivery_lat': delivery_lat, 'delivery_lon': delivery_lon, 'ts': ts} AS delivery_status
  FROM (<<delivery_status_upsert>>) WHERE is_current
)
SELECT o.id, o.user_id, o.delivery_lat, o.delivery_lon,
       coalesce(h.statuses, []::STRUCT(ts TIMESTAMP, status VARCHAR)[]) AS statuses,
       coalesce(p.products, []::STRUCT(product VARCHAR, price DOUBLE, image VARCHAR, quantity INTEGER)[]) AS products,
       d.delivery_status
FROM orders o LEFT JOIN h ON h.id = o.id LEFT JOIN p ON p.order_id = o.id LEFT JOIN d ON d.id = o.id
