, contacts AS (
  SELECT DISTINCT order_name, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS customer FROM raw WHERE email IS NOT NULL),
active AS (
  SELECT DISTINCT f.shop_id, c.customer, f.year_month
  FROM contacts c JOIN feats f USING (order_name) WHERE f.year_month IS NOT NULL),
firsts AS (SELECT shop_id, customer, min(year_month) AS first_month FROM active GROUP BY ALL)
SELECT a.shop_id, a.year_month, count(*) AS customers,
  count(*) FILTER (WHERE a.year_month > f.first_month) AS returning,
  (count(*) FILTER (WHERE a.year_month > f.first_month)) / count(*) AS returning_share
FROM active a JOIN firsts f USING (shop_id, customer) GROUP BY a.shop_id, a.year_month
