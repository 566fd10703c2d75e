SELECT shop_id, category_group, date, actual, forecast, actual - forecast AS error FROM (
  SELECT shop_id, category_group, date, quantity AS actual,
    lag(quantity, 7) OVER (PARTITION BY shop_id, category_group ORDER BY date) AS forecast,
    row_number() OVER (PARTITION BY shop_id, category_group ORDER BY date DESC) AS r
  FROM demand) WHERE r <= 30
