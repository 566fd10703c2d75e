, tl AS (
  SELECT shop_id, date, subtotal, row_number() OVER (PARTITION BY shop_id ORDER BY date DESC) AS rec FROM dfill),
h AS (
  SELECT shop_id, (max(date) + INTERVAL 1 DAY)::DATE AS date, list(subtotal ORDER BY date) AS v
  FROM tl WHERE rec <= 30 GROUP BY shop_id),
plan AS (
  SELECT shop_id, try_strptime(left(dates, 10), '%Y-%m-%d')::DATE AS date,
    max(CASE WHEN isfinite(marketing_budget) THEN marketing_budget ELSE 0.0 END) AS budget
  FROM budget_plan WHERE try_strptime(left(dates, 10), '%Y-%m-%d') IS NOT NULL GROUP BY ALL)
SELECT h.shop_id, h.date, (isodow(h.date) - 1)::INTEGER AS dayofweek, day(h.date) AS day, month(h.date) AS month,
  quarter(h.date) AS quarter, CASE WHEN isodow(h.date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  coalesce(p.budget, 0.0) AS marketing_budget,
  CASE WHEN len(v) >= 1 THEN v[-1] ELSE list_avg(v) END AS lag_1,
  CASE WHEN len(v) >= 7 THEN v[-7] ELSE list_avg(v) END AS lag_7,
  CASE WHEN len(v) >= 14 THEN v[-14] ELSE list_avg(v) END AS lag_14,
  CASE WHEN len(v) >= 30 THEN v[-30] ELSE list_avg(v) END AS lag_30,
  list_avg(v[-7:]) AS rolling_mean_7, list_stddev_samp(v[-7:]) AS rolling_std_7,
  list_avg(v[-14:]) AS rolling_mean_14, list_stddev_samp(v[-14:]) AS rolling_std_14,
  list_avg(v[-30:]) AS rolling_mean_30, list_stddev_samp(v[-30:]) AS rolling_std_30
FROM h LEFT JOIN plan p USING (shop_id, date)
