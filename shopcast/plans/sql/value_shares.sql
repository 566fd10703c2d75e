SELECT shop_id, payment_method, count(*) AS orders,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS percent
  FROM orders WHERE payment_method IS NOT NULL GROUP BY shop_id, payment_method
