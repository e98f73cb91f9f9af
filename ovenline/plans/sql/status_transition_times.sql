-- Time spent in each status that was followed by another.
SELECT * FROM (
  SELECT id, status, ts AS entered_at,
         lead(ts) OVER w AS left_at, lead(status) OVER w AS next_status,
         (epoch_ms(lead(ts) OVER w) - epoch_ms(ts)) / 1000.0 AS seconds
  FROM (<<orders_enriched_upsert>>)
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
) WHERE left_at IS NOT NULL
