-- Quantities within six hours before and after every direct change of a product's price.
WITH v AS (
  SELECT product_id, valid_from, price, lag(price) OVER w AS old_price, lag(valid_to) OVER w AS ended
  FROM (<<product_price_history>>) WHERE valid_to IS NULL OR valid_to > valid_from
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
), c AS (
  SELECT product_id, valid_from AS changed_at, old_price, price AS new_price FROM v WHERE ended = valid_from AND old_price <> price
), l AS MATERIALIZED (SELECT product_id AS sold, ts, coalesce(quantity, 0) AS quantity FROM (<<order_items_enrich>>)), s AS (
  SELECT c.*,
         coalesce(sum(quantity) FILTER (ts < changed_at AND sold = product_id), 0)::BIGINT AS quantity_before,
         coalesce(sum(quantity) FILTER (ts >= changed_at AND sold = product_id), 0)::BIGINT AS quantity_after,
         sum(quantity) FILTER (ts < changed_at) AS all_before, sum(quantity) FILTER (ts >= changed_at) AS all_after
  FROM c LEFT JOIN l ON ts >= changed_at - INTERVAL 6 HOUR AND ts < changed_at + INTERVAL 6 HOUR GROUP BY ALL
)
SELECT product_id, changed_at, old_price, new_price, quantity_before, quantity_after,
       quantity_before / nullif(all_before, 0) AS share_before, quantity_after / nullif(all_after, 0) AS share_after
FROM s
