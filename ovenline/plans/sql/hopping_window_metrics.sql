-- 60 s windows every second; an order counts where the window ends more than 60 s after nothing newer had arrived.
WITH o AS (
  SELECT o.ts, o.price,
         max(o.ts) OVER (ORDER BY f.msg_time, f.msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM (<<order_ingest>>) o JOIN order_feed f ON f.msg_offset = o.msg_offset
), w AS (
  SELECT date_trunc('second', ts) - to_seconds(k) AS window_start, price, stream_time
  FROM o, range(0, 60) AS t(k)
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*)::BIGINT AS orders,
       sum(coalesce(price, 0))::DOUBLE AS revenue
FROM w WHERE window_start + INTERVAL 120 SECOND > stream_time
GROUP BY window_start
