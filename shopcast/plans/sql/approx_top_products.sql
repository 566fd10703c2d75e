, c AS (SELECT shop_id, lower(regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product,
  count(*) AS n FROM raw GROUP BY ALL),
t AS (SELECT shop_id, count(*) AS total FROM raw GROUP BY ALL)
SELECT c.shop_id, c.product, c.n::DOUBLE AS est_lines, c.n / t.total AS share FROM c JOIN t USING (shop_id)
WHERE c.n >= 0.01 * t.total
