-- Top five products of the minute up to 14:30 UTC by line count.
WITH agg AS (
  SELECT product_name AS product, product_image AS image, count(*) AS lines,
         count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::DOUBLE AS quantity
  FROM (<<order_items_enrich>>)
  WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00'
  GROUP BY product_name, product_image
)
SELECT rank::INTEGER AS rank, product, image, orders, quantity, quantity / orders AS quantity_per_order FROM (
  SELECT *, row_number() OVER (ORDER BY lines DESC, product NULLS FIRST, image NULLS FIRST) AS rank FROM agg
) WHERE rank <= 5
