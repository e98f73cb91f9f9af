-- E-mail addresses (trimmed, lower-cased) shared by two or more users.
SELECT email_key, list_sort(list(id)) AS ids, count(*)::BIGINT AS users FROM (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, id FROM shop_users WHERE email IS NOT NULL
) GROUP BY email_key HAVING count(*) >= 2
