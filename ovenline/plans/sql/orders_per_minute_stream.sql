-- Orders and revenue per minute over every valid order, however late.
SELECT date_trunc('minute', ts) AS bucket, count(*)::BIGINT AS orders, sum(price)::DOUBLE AS revenue
FROM (<<order_ingest>>) GROUP BY 1
