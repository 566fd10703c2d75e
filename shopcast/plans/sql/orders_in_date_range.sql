SELECT order_name, shop_id, created_local, total FROM orders
  WHERE created_local >= TIMESTAMP '2024-01-01 00:00:00' AND created_local < TIMESTAMP '2024-04-01 00:00:00'
