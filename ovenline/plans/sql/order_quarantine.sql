-- Order records that give no valid order, with the first reason that applies.
WITH parsed AS (
  SELECT msg_offset, msg_key, msg_time, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM order_feed
), objects AS (
  SELECT *, CASE WHEN is_object THEN payload END AS obj FROM parsed
), fields AS (
  SELECT *,
         obj->>'id' AS id,
         CASE WHEN is_object THEN CASE WHEN regexp_full_match((obj->>'createdAt'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN date_trunc('millisecond', try_cast(replace((obj->>'createdAt'), 'T', ' ') AS TIMESTAMP)) END END AS ts,
         CASE WHEN is_object AND regexp_full_match(obj->>'userId', '-?[0-9]+')
              THEN try_cast(obj->>'userId' AS BIGINT) END AS user_id
  FROM objects
)
SELECT msg_offset, msg_key, msg_time, payload,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT is_object THEN 'malformed'
            WHEN id IS NULL THEN 'missing_id' WHEN ts IS NULL THEN 'bad_created_at' ELSE 'bad_user_id' END AS reason
FROM fields
WHERE payload IS NULL OR NOT is_object OR id IS NULL OR ts IS NULL OR user_id IS NULL
