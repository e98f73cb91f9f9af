-- Orders that arrived too late for some of their 60 hopping windows, and how many they missed.
WITH o AS (
  SELECT o.id, o.msg_offset, o.ts,
         max(o.ts) OVER (ORDER BY f.msg_time, f.msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM (<<order_ingest>>) o JOIN order_feed f ON f.msg_offset = o.msg_offset
), d AS (
  SELECT id, msg_offset, ts, stream_time,
         count(*) FILTER (WHERE date_trunc('second', ts) - to_seconds(k) + INTERVAL 120 SECOND <= stream_time)::INTEGER
           AS dropped_windows
  FROM o, range(0, 60) AS t(k) GROUP BY id, msg_offset, ts, stream_time
)
SELECT * FROM d WHERE dropped_windows > 0
