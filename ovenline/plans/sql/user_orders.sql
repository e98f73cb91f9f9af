-- Each user's orders by current status time, newest first, at most 50.
SELECT user_id, rank::INTEGER AS rank, id, price::DOUBLE AS price, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id) AS rank FROM (<<current_order_state>>)
) WHERE rank <= 50
