-- The dashboard panels in long form, each from the statement of its query.
WITH kpi AS (<<kpi_deltas>>), minutes AS (<<orders_per_minute>>), items AS (<<popular_items>>),
     categories AS (<<popular_categories>>), dwell AS (<<status_dwell_stats>>), stuck AS (<<stuck_orders>>),
     latest AS (<<latest_orders>>), wide AS (
  SELECT 'kpi_deltas' AS panel, 1 AS row_no, NULL AS label, NULL AS detail,
         map {'orders': orders::DOUBLE, 'revenue': revenue, 'avg_order_value': avg_order_value,
              'orders_delta': orders_delta, 'revenue_delta': revenue_delta, 'avg_delta': avg_delta} AS measures
  FROM kpi
  UNION ALL
  SELECT 'orders_per_minute', row_number() OVER (ORDER BY bucket_text), bucket_text, NULL,
         map {'orders': orders::DOUBLE, 'revenue': revenue} FROM minutes
  UNION ALL
  SELECT 'popular_items', rank, product, image,
         map {'orders': orders::DOUBLE, 'quantity': quantity, 'quantity_per_order': quantity_per_order} FROM items
  UNION ALL
  SELECT 'popular_categories', rank, category, NULL, map {'orders': orders::DOUBLE, 'quantity': quantity} FROM categories
  UNION ALL
  SELECT 'status_dwell_stats', row_number() OVER (ORDER BY status), status, NULL,
         map {'min': min::DOUBLE, 'percentile50': percentile50, 'avg': avg, 'percentile75': percentile75,
              'percentile90': percentile90, 'percentile99': percentile99, 'max': max} FROM dwell
  UNION ALL
  SELECT 'stuck_orders', rank, id, strftime(ts, '%Y-%m-%d %H:%M:%S'),
         map {'price': price, 'time_in_status': time_in_status} FROM stuck WHERE rank <= 5
  UNION ALL
  SELECT 'latest_orders', rank, id, date_time,
         map {'price': price, 'user_id': user_id::DOUBLE, 'products_ordered': products_ordered::DOUBLE,
              'total_quantity': total_quantity::DOUBLE} FROM latest
)
SELECT panel, row_no::INTEGER AS row_no, label, detail, entry.key AS measure, entry.value AS value
FROM (SELECT panel, row_no, label, detail, unnest(map_entries(measures)) AS entry FROM wide)
