-- Lines that the live join with the product table at 14:30 UTC gave another product version than the one in force.
WITH old AS (<<enrich_items_current_catalog>>), new AS (
  SELECT * FROM (<<order_items_enrich>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
), b AS (
  SELECT coalesce(n.order_id, o.order_id) AS order_id, coalesce(n.line_no, o.line_no) AS line_no, CAST(coalesce(n.ts, o.ts) AS DATE) AS dt,
         CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete'
              WHEN (o.product_name, o.product_category, o.product_image, o.product_price)
                   IS DISTINCT FROM (n.product_name, n.product_category, n.product_image, n.product_price) THEN 'update' END AS action,
         o.product_price AS stored_price, n.product_price AS right_price
  FROM old o FULL JOIN new n ON o.order_id = n.order_id AND o.line_no = n.line_no
)
SELECT * FROM b WHERE action IS NOT NULL
