-- Per-second orders and revenue of the ten minutes up to 14:30 UTC, newest 10,000 seconds.
SELECT date_trunc('second', ts) AS bucket, strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S') AS bucket_text,
       count(*)::BIGINT AS orders, sum(price)::DOUBLE AS revenue
FROM (<<order_ingest>>)
WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 10 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00'
GROUP BY 1, 2 ORDER BY bucket DESC LIMIT 10000
