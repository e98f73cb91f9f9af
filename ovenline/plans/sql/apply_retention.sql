-- Orders of the day up to 14:30 UTC.
SELECT * FROM (<<order_ingest>>) WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 DAY AND ts <= TIMESTAMP '2026-05-05 14:30:00'
