-- Per customer: orders, spend, mean order value over priced orders, first and last order.
SELECT user_id, count(*)::BIGINT AS orders, sum(price)::DOUBLE AS revenue,
       (sum(price) / count(price))::DOUBLE AS avg_order_value, min(ts) AS first_ts, max(ts) AS last_ts,
       user_id IN (SELECT id FROM shop_users) AS known_user
FROM (<<order_ingest>>)
GROUP BY user_id
