-- Latest status version per order at 2026-05-05 14:30 UTC.
SELECT id, user_id, status, price, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
  FROM (<<orders_enriched_upsert>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
) WHERE rn = 1
