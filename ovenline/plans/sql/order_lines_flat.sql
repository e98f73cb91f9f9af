-- One flat row per enriched line of every order, fields named by their path.
SELECT l.order_id AS id, o.user_id, l.ts AS created_at, o.price, l.line_no AS "items.line_no",
       l.product_id AS "items.product.id", l.product_name AS "items.product.name", l.product_category AS "items.product.category",
       l.product_image AS "items.product.image", l.product_price AS "items.product.price", l.quantity AS "items.quantity"
FROM (<<order_items_enrich>>) l JOIN (<<order_ingest>>) o ON o.id = l.order_id
