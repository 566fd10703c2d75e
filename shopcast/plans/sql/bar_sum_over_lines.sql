SELECT shop_id, shipping_method, coalesce(sum(total), 0.0) AS value
  FROM clean WHERE shipping_method IS NOT NULL GROUP BY ALL
