, basket AS (
  SELECT DISTINCT shop_id, order_name,
    regexp_replace(regexp_replace(lower(item_name), '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS product
  FROM raw),
held AS (SELECT shop_id, product, count(*) AS n FROM basket GROUP BY ALL),
shop_orders AS (SELECT shop_id, count(DISTINCT order_name) AS n FROM raw GROUP BY ALL),
pairs AS (
  SELECT a.shop_id, a.product, b.product AS companion, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.shop_id = b.shop_id AND a.order_name = b.order_name AND a.product <> b.product
  GROUP BY ALL)
SELECT p.shop_id, p.product,
  row_number() OVER (PARTITION BY p.shop_id, p.product ORDER BY p.orders_together DESC, p.companion)::INTEGER AS rank,
  p.companion, p.orders_together, p.orders_together / h.n AS confidence,
  (p.orders_together / h.n) / (c.n / s.n) AS lift
FROM pairs p JOIN held h ON h.shop_id = p.shop_id AND h.product = p.product
JOIN held c ON c.shop_id = p.shop_id AND c.product = p.companion
JOIN shop_orders s ON s.shop_id = p.shop_id
QUALIFY rank <= 10
