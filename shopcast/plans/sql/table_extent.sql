SELECT shop_id, count(*) AS lines, count(DISTINCT order_name) AS orders,
  min(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000)::DATE) AS first_date,
  max(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000)::DATE) AS last_date
  FROM raw GROUP BY shop_id
