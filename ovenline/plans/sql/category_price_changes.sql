-- Consecutive product versions with different prices: the change, its time and category.
WITH v AS (
  SELECT product_id, valid_from, category, name, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY valid_from, valid_to NULLS LAST) AS old_price
  FROM (<<product_price_history>>)
)
SELECT category, product_id, name, valid_from AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (price - old_price) / old_price * 100 END AS change_pct
FROM v WHERE old_price IS NOT NULL AND price IS NOT NULL AND price <> old_price
