-- Orders holding both products of every pair bought together, and each product alone.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM (<<order_items_enrich>>)),
singles AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_together,
       any_value(sa.n)::BIGINT AS orders_a, any_value(sb.n)::BIGINT AS orders_b
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN singles sa ON sa.product_id = a.product_id JOIN singles sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
