-- Status versions up to 14:30 UTC per order, newest first, at most 50.
SELECT id, rank::INTEGER AS rank, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, status, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rank
  FROM (<<orders_enriched_upsert>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
) WHERE rank <= 50
