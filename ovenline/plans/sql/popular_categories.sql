-- Top five categories of the minute before 14:30 UTC, ranked by line count.
WITH lines AS (
<<order_items_enrich>>
), agg AS (
  SELECT product_category AS category, count(*) AS lines, count(DISTINCT order_id) AS orders,
         sum(quantity)::DOUBLE AS quantity
  FROM lines
  WHERE ts > TIMESTAMP '2026-05-05 14:29:00' AND ts <= TIMESTAMP '2026-05-05 14:30:00'
  GROUP BY product_category
)
SELECT rank::INTEGER AS rank, category, orders, quantity FROM (
  SELECT *, row_number() OVER (ORDER BY lines DESC, category) AS rank FROM agg
) WHERE rank <= 5
