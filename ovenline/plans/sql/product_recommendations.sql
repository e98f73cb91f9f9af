-- The five best-scored products on sale that each user never ordered.
WITH bought AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM (<<order_items_enrich>>) l JOIN (<<order_ingest>>) o ON o.id = l.order_id
), on_sale AS (
  SELECT coalesce(after.id, key_id) AS product_id, after.name AS product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY msg_time DESC, msg_offset DESC) AS rn
    FROM product_changes WHERE op IS NOT NULL
  ) WHERE rn = 1 AND op <> 'd'
), scored AS (
  SELECT b.user_id, s.product_id, s.product_name, sum(p.orders_together)::BIGINT AS score
  FROM bought b JOIN (<<product_pair_affinity>>) p ON b.product_id IN (p.product_a, p.product_b)
  JOIN on_sale s ON s.product_id = CASE WHEN p.product_a = b.product_id THEN p.product_b ELSE p.product_a END
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = b.user_id AND x.product_id = s.product_id)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank FROM scored
)
SELECT user_id, rank, product_id, product_name, score FROM ranked WHERE rank <= 5
