, r AS (SELECT shop_id, subtotal AS a, total_prev_week AS p FROM daily WHERE total_prev_week IS NOT NULL)
SELECT shop_id, count(*) AS n, avg((a - p) * (a - p)) AS mse, sqrt(avg((a - p) * (a - p))) AS rmse, avg(abs(a - p)) AS mae,
  CASE WHEN var_pop(a) <> 0 THEN 1 - avg((a - p) * (a - p)) / var_pop(a) END AS r2,
  100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a <> 0) AS mape, count(*) FILTER (WHERE a = 0) AS zero_actuals
FROM r GROUP BY shop_id
