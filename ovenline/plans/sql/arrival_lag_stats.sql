-- Arrival lag (arrival cut to milliseconds minus creation, seconds) per UTC hour of creation.
WITH l AS (
  SELECT date_trunc('hour', o.ts) AS hour, (epoch_us(f.msg_time) // 1000 - epoch_ms(o.ts)) / 1000.0 AS lag
  FROM (<<order_ingest>>) o JOIN order_feed f ON f.msg_offset = o.msg_offset
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY lag) - 1 AS r, count(*) OVER (PARTITION BY hour) AS n FROM l
)
SELECT hour, count(*)::BIGINT AS orders,
       max(CASE WHEN r = floor(n * 50 / 100) THEN lag END) AS p50_lag,
       max(CASE WHEN r = floor(n * 99 / 100) THEN lag END) AS p99_lag,
       max(lag) AS max_lag, min(lag) AS min_lag,
       count(*) FILTER (WHERE lag > 60)::BIGINT AS late_60s, count(*) FILTER (WHERE lag > 21600)::BIGINT AS late_6h
FROM r GROUP BY hour
