-- Each order's first 20 lines with catalogue price and image.
SELECT order_id, line_no, product_name AS product, product_price AS price, product_image AS image, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM (<<order_items_enrich>>)
) WHERE rn <= 20
