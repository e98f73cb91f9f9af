-- Number of valid, distinct orders.
SELECT count(*)::BIGINT AS orders FROM (<<order_ingest>>)
