-- Lines, quantity, orders and revenue per category and shop-local (UTC+05:30) date.
SELECT CAST(ts + INTERVAL 330 MINUTE AS DATE) AS local_date, product_category AS category,
       count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity * line_price)::DOUBLE AS revenue
FROM (<<order_items_enrich>>)
GROUP BY 1, 2
