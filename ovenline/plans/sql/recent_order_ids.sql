-- Ids of the 50 newest orders up to 14:30 UTC.
SELECT row_number() OVER (ORDER BY ts DESC, id DESC)::INTEGER AS rank, id, ts
FROM (<<order_ingest>>) WHERE ts <= TIMESTAMP '2026-05-05 14:30:00'
ORDER BY ts DESC, id DESC LIMIT 50
