-- Per topic and arrival day: records, those that supply a row, those set aside, and the rest.
WITH records AS (
  SELECT 'orders' AS feed, msg_offset, CAST(msg_time AS DATE) AS day FROM order_feed
  UNION ALL SELECT 'statuses', msg_offset, CAST(msg_time AS DATE) FROM status_feed
  UNION ALL SELECT 'positions', msg_offset, CAST(msg_time AS DATE) FROM position_feed
), accepted AS (
  SELECT 'orders' AS feed, msg_offset FROM (<<order_ingest>>)
  UNION ALL SELECT 'statuses', seq FROM (<<orders_enriched_upsert>>)
  UNION ALL SELECT 'positions', seq FROM (<<delivery_status_upsert>>)
), rejected AS (
  SELECT 'orders' AS feed, msg_offset FROM (<<order_quarantine>>)
  UNION ALL SELECT 'statuses', msg_offset FROM (<<status_quarantine>>)
  UNION ALL SELECT 'positions', msg_offset FROM (<<position_quarantine>>)
), days AS (SELECT DISTINCT feed, msg_offset, day FROM records)
SELECT r.feed, r.day, r.records, coalesce(a.n, 0) AS accepted, coalesce(q.n, 0) AS rejected,
       r.records - coalesce(a.n, 0) - coalesce(q.n, 0) AS repeated
FROM (SELECT feed, day, count(*) AS records FROM records GROUP BY feed, day) r
LEFT JOIN (SELECT feed, day, count(*) AS n FROM accepted JOIN days USING (feed, msg_offset) GROUP BY feed, day) a USING (feed, day)
LEFT JOIN (SELECT feed, day, count(*) AS n FROM rejected JOIN days USING (feed, msg_offset) GROUP BY feed, day) q USING (feed, day)
