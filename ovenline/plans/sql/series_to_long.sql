-- The per-minute series as (bucket, measure, value) rows.
SELECT bucket, 'orders' AS variable, orders::DOUBLE AS value FROM (<<orders_per_minute>>)
UNION ALL
SELECT bucket, 'revenue', revenue FROM (<<orders_per_minute>>)
