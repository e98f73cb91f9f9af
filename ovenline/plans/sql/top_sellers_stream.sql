-- The five products with the most order lines in the hour up to 14:30 UTC.
SELECT row_number() OVER (ORDER BY count(*) DESC, product_name)::INTEGER AS rank, product_name AS product, count(*) AS lines
FROM (<<order_items_enrich>>)
WHERE ts > TIMESTAMP '2026-05-05 13:30:00' AND ts <= TIMESTAMP '2026-05-05 14:30:00' AND product_name IS NOT NULL
GROUP BY product_name ORDER BY rank LIMIT 5
