-- Long series rows with open-bucket flags and each measure's maximum.
WITH s AS (<<series_to_long>>), b AS (
  SELECT bucket, dense_rank() OVER (ORDER BY bucket DESC) AS r FROM (SELECT DISTINCT bucket FROM s)
)
SELECT s.bucket, s.variable, s.value, b.r > 1 AS complete, b.r <= 2 AS trailing,
       max(s.value) OVER (PARTITION BY s.variable) AS max_value
FROM s JOIN b ON b.bucket = s.bucket
