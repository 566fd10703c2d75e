, valid AS (SELECT shop_id, date, max(valid_budget) AS v FROM budget_hist WHERE date IS NOT NULL GROUP BY ALL),
merged AS (
  SELECT coalesce(d.shop_id, v.shop_id) AS shop_id, coalesce(d.date, v.date) AS date, d.date IS NOT NULL AS in_series, v.v
  FROM dfill d FULL JOIN valid v ON d.shop_id = v.shop_id AND d.date = v.date),
filled AS (SELECT shop_id, date, in_series,
  last_value(v IGNORE NULLS) OVER (PARTITION BY shop_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM merged)
SELECT shop_id, date, coalesce(f, 0.0) AS budget FROM filled WHERE in_series
