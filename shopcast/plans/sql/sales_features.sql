, s AS (SELECT d.shop_id, d.date, d.subtotal AS target, coalesce(b.budget, 0.0) AS marketing_budget
  FROM dfill d LEFT JOIN budget_day b USING (shop_id, date)),
f AS (SELECT shop_id, date, target, (isodow(date) - 1)::INTEGER AS dayofweek, day(date) AS day, month(date) AS month,
    quarter(date) AS quarter, CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend, marketing_budget,
    lag(target, 1) OVER w AS lag_1, lag(target, 7) OVER w AS lag_7, lag(target, 14) OVER w AS lag_14, lag(target, 30) OVER w AS lag_30,
    avg(target) OVER w7 AS rolling_mean_7, stddev_samp(target) OVER w7 AS rolling_std_7,
    avg(target) OVER w14 AS rolling_mean_14, stddev_samp(target) OVER w14 AS rolling_std_14,
    avg(target) OVER w30 AS rolling_mean_30, stddev_samp(target) OVER w30 AS rolling_std_30,
    row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY shop_id ORDER BY date),
    w7 AS (PARTITION BY shop_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY shop_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (PARTITION BY shop_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (n) FROM f WHERE n > 30
