, yr AS (
  SELECT unnest(range(year(min(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000))),
                      year(max(make_timestamp(epoch_us(try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z')) + 7200000000))) + 2)) AS y
  FROM raw),
ev AS (
  SELECT y AS year, 'Valentine''s Day' AS event, make_date(y, 2, 14) AS date FROM yr
  UNION ALL SELECT y, 'Mother''s Day', make_date(y, 3, 21) FROM yr
  UNION ALL SELECT y, 'Black Friday',
    (make_date(y, 11, 1) + INTERVAL (((3 - (isodow(make_date(y, 11, 1)) - 1) + 7) % 7) + 22) DAY)::DATE FROM yr
  UNION ALL SELECT y, 'Christmas', make_date(y, 12, 25) FROM yr)
SELECT year::INTEGER AS year, event, date FROM ev
