-- Orders whose delivery point is missing or not strictly inside the delivery polygon.
WITH edges(y1, x1, y2, x2) AS (VALUES
    (13.068435398495534, 77.49105088969723, 13.068435398495534, 77.49105088969723),
    (13.068435398495534, 77.49105088969723, 12.990166178540756, 77.47525804301755),
    (12.990166178540756, 77.47525804301755, 12.911872285691553, 77.48143785258786),
    (12.911872285691553, 77.48143785258786, 12.875058978354334, 77.5164567734863),
    (12.875058978354334, 77.5164567734863, 12.8596627183304, 77.60778062602536),
    (12.8596627183304, 77.60778062602536, 12.901163518471398, 77.7087175156738),
    (12.901163518471398, 77.7087175156738, 12.960056055140743, 77.72245042583005),
    (12.960056055140743, 77.72245042583005, 12.984813534241871, 77.75334947368161),
    (12.984813534241871, 77.75334947368161, 13.013582640465126, 77.7251970078613),
    (13.013582640465126, 77.7251970078613, 13.060408925722843, 77.64760606547848),
    (13.060408925722843, 77.64760606547848, 13.08314992060076, 77.65859239360348),
    (13.08314992060076, 77.65859239360348, 13.102879378644063, 77.61258714458005),
    (13.102879378644063, 77.61258714458005, 13.091844452767342, 77.55559556743161),
    (13.091844452767342, 77.55559556743161, 13.068435398495534, 77.49105088969723)
), orders AS (<<order_ingest>>), pts AS (
  SELECT id AS k, delivery_lat AS lat, delivery_lon AS lon FROM orders
  WHERE delivery_lat IS NOT NULL AND delivery_lon IS NOT NULL
), ins AS (
  SELECT p.k,
         sum(CASE WHEN y1 <> y2 AND ((y1 > p.lat) <> (y2 > p.lat))
                       AND p.lon < (x2 - x1) * (p.lat - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1
         AND NOT bool_or((x2 - x1) * (p.lat - y1) - (y2 - y1) * (p.lon - x1) = 0
                         AND p.lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                         AND p.lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS inside
  FROM pts p, edges GROUP BY p.k
)
SELECT o.id, o.user_id, o.delivery_lat, o.delivery_lon,
       CASE WHEN o.delivery_lat IS NULL OR o.delivery_lon IS NULL THEN 'missing' ELSE 'outside' END AS reason
FROM orders o LEFT JOIN ins ON ins.k = o.id
WHERE o.delivery_lat IS NULL OR o.delivery_lon IS NULL OR NOT ins.inside
