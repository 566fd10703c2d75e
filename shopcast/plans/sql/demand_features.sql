, f AS (
  SELECT shop_id, category_group, date, quantity AS target, (isodow(date) - 1)::INTEGER AS dayofweek, day(date) AS day,
    month(date) AS month, quarter(date) AS quarter, CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    lag(quantity, 1) OVER w::DOUBLE AS lag_1, lag(quantity, 7) OVER w::DOUBLE AS lag_7,
    lag(quantity, 14) OVER w::DOUBLE AS lag_14, lag(quantity, 30) OVER w::DOUBLE AS lag_30,
    avg(quantity) OVER w7 AS rolling_mean_7, stddev_samp(quantity) OVER w7 AS rolling_std_7,
    avg(quantity) OVER w14 AS rolling_mean_14, stddev_samp(quantity) OVER w14 AS rolling_std_14,
    avg(quantity) OVER w30 AS rolling_mean_30, stddev_samp(quantity) OVER w30 AS rolling_std_30,
    row_number() OVER w AS n
  FROM demand WINDOW w AS (PARTITION BY shop_id, category_group ORDER BY date),
    w7 AS (PARTITION BY shop_id, category_group ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY shop_id, category_group ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (PARTITION BY shop_id, category_group ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (n) FROM f WHERE n > 30
