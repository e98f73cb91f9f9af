-- Orders, oldest status time and revenue per current status at 14:30 UTC.
SELECT status, count(*)::BIGINT AS orders, min(ts) AS oldest_ts, sum(price)::DOUBLE AS revenue
FROM (<<current_order_state>>) GROUP BY status
