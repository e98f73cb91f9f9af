-- Last-minute KPIs and their change from the minute before; deltas need a positive previous value.
WITH p AS (<<period_overview>>), k AS (
  SELECT events_1min AS orders, total_1min AS revenue,
         CASE WHEN events_1min > 0 THEN total_1min / events_1min END AS avg_order_value,
         events_1min_2min AS prev_orders, total_1min_2min AS prev_revenue,
         CASE WHEN events_1min_2min > 0 THEN total_1min_2min / events_1min_2min END AS prev_avg
  FROM p
)
SELECT orders, revenue, avg_order_value,
       CASE WHEN prev_orders > 0 THEN orders - prev_orders END AS orders_delta,
       CASE WHEN prev_revenue > 0 THEN revenue - prev_revenue END AS revenue_delta,
       CASE WHEN prev_avg > 0 THEN avg_order_value - prev_avg END AS avg_delta
FROM k
