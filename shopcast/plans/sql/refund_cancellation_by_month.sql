SELECT shop_id, year_month, count(*) AS orders,
  count(*) FILTER (WHERE cancelled = 1) AS cancelled,
  (count(*) FILTER (WHERE cancelled = 1)) / count(*) AS cancel_rate,
  coalesce(sum(refunded_amount), 0.0) AS refunded FROM feats WHERE year_month IS NOT NULL GROUP BY ALL
