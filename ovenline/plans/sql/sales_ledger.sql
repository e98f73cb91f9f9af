-- Orders per shop-local day and the later of it and the day of their arrival.
WITH o AS (
  SELECT CAST(o.ts + INTERVAL 330 MINUTE AS DATE) AS business_date, CAST(f.msg_time + INTERVAL 330 MINUTE AS DATE) AS arrived, o.price
  FROM (<<order_ingest>>) o JOIN order_feed f USING (msg_offset)
)
SELECT business_date, greatest(business_date, arrived) AS booked_on, count(*) AS orders,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS revenue, greatest(business_date, arrived) > business_date AS is_correction
FROM o GROUP BY ALL
