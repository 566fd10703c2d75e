, per_order AS (
  SELECT shop_id, upload_id, order_name,
    arg_min(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000)::DATE, line_seq)
      FILTER (WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL) AS order_date
  FROM raw GROUP BY ALL),
per_file AS (SELECT shop_id, upload_id, max(order_date) AS fmax FROM per_order WHERE order_date IS NOT NULL GROUP BY ALL),
seen AS (SELECT shop_id, upload_id, max(fmax) OVER (PARTITION BY shop_id ORDER BY upload_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM per_file)
SELECT p.shop_id, p.upload_id, p.order_name, p.order_date, (s.seen_max - p.order_date)::INTEGER AS late_days
FROM per_order p JOIN seen s USING (shop_id, upload_id) WHERE p.order_date < s.seen_max
