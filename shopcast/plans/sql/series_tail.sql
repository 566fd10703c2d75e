SELECT shop_id, recency::INTEGER AS recency, date, subtotal FROM (
  SELECT shop_id, date, subtotal, row_number() OVER (PARTITION BY shop_id ORDER BY date DESC) AS recency
  FROM dfill) WHERE recency <= 30
