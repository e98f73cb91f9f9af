-- Earliest stored window starting in each of the last two minutes before 14:30 UTC.
WITH w AS (<<hopping_window_metrics>>),
cur AS (SELECT orders, revenue FROM w WHERE window_start BETWEEN TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 60 SECOND AND TIMESTAMP '2026-05-05 14:30:00'
        ORDER BY window_start LIMIT 1),
prev AS (SELECT orders, revenue FROM w
         WHERE window_start BETWEEN TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 120 SECOND AND TIMESTAMP '2026-05-05 14:30:00' - INTERVAL 60 SECOND
         ORDER BY window_start LIMIT 1)
SELECT coalesce((SELECT orders FROM cur), 0)::BIGINT AS current_orders,
       coalesce((SELECT revenue FROM cur), 0.0)::DOUBLE AS current_revenue,
       coalesce((SELECT orders FROM prev), 0)::BIGINT AS previous_orders,
       coalesce((SELECT revenue FROM prev), 0.0)::DOUBLE AS previous_revenue
