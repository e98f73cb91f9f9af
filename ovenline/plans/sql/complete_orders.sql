-- Orders with their enriched lines nested in line order; orders without one vanish.
WITH orders AS (<<order_ingest>>), lines AS (<<order_items_enrich>>)
SELECT o.id, o.user_id, o.ts AS created_at, o.price,
       list({'line_no': l.line_no,
             'product': {'id': l.product_id, 'name': l.product_name, 'category': l.product_category,
                         'image': l.product_image, 'price': l.product_price},
             'quantity': l.quantity} ORDER BY l.line_no) AS items
FROM orders o JOIN lines l ON l.order_id = o.id
GROUP BY o.id, o.user_id, o.ts, o.price
