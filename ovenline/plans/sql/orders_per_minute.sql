-- Per-minute orders and revenue of the hour up to 14:30 UTC, newest 60 minutes.
SELECT date_trunc('minute', ts) AS bucket, strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M:%S') AS bucket_text,
       count(*)::BIGINT AS orders, sum(price)::DOUBLE AS revenue
FROM (<<order_ingest>>)
WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 HOUR AND ts <= TIMESTAMP '2026-05-05 14:30:00'
GROUP BY 1, 2 ORDER BY bucket DESC LIMIT 60
