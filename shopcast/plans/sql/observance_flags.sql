, span AS (
  SELECT min(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000)::DATE) AS lo,
         max(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000)::DATE) AS hi FROM raw),
days AS (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT d.date,
  CASE WHEN EXISTS (SELECT 1 FROM observances o WHERE o.kind = 'fasting' AND d.date BETWEEN o.start_date AND o.end_date) THEN 1 ELSE 0 END AS is_fasting,
  CASE WHEN EXISTS (SELECT 1 FROM observances o WHERE o.kind = 'feast' AND d.date BETWEEN o.start_date AND o.end_date) THEN 1 ELSE 0 END AS is_feast
FROM days d
