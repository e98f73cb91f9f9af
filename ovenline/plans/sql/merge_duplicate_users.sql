-- One row per e-mail address (or user without one) with the orders of all its ids.
WITH keyed AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM shop_users
), mapped AS (
  SELECT *, CASE WHEN email_key IS NULL THEN id ELSE min(id) OVER (PARTITION BY email_key) END AS master_id FROM keyed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY master_id ORDER BY updated_at DESC, id DESC) AS rn FROM mapped
), credit AS (
  SELECT m.master_id, count(*) AS orders, sum(o.price::DOUBLE) AS revenue
  FROM (<<order_ingest>>) o JOIN mapped m ON m.id = o.user_id GROUP BY m.master_id
)
SELECT r.master_id, i.ids, r.email_key, r.first_name, r.last_name, r.residence, r.lat, r.lon,
       coalesce(c.orders, 0)::BIGINT AS orders, coalesce(c.revenue, 0.0)::DOUBLE AS revenue
FROM ranked r JOIN (SELECT master_id, list_sort(list(id)) AS ids FROM mapped GROUP BY master_id) i USING (master_id)
LEFT JOIN credit c USING (master_id) WHERE r.rn = 1
