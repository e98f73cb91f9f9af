-- Counts and revenue of the minute up to 14:30 UTC and of the minute before.
SELECT count(*) FILTER (WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00')::BIGINT AS events_1min,
       count(*) FILTER (WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 2 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 MINUTE)::BIGINT AS events_1min_2min,
       coalesce(sum(price) FILTER (WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00'), 0)::DOUBLE AS total_1min,
       coalesce(sum(price) FILTER (WHERE ts > TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 2 MINUTE AND ts <= TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 1 MINUTE), 0)::DOUBLE
         AS total_1min_2min
FROM (<<order_ingest>>)
