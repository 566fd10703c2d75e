SELECT d.shop_id, strftime(d.date, '%Y-%m') AS year_month, sum(d.subtotal) AS revenue,
  sum(coalesce(b.budget, 0.0)) AS budget, sum(d.subtotal) / nullif(sum(coalesce(b.budget, 0.0)), 0) AS revenue_per_budget
  FROM dfill d LEFT JOIN budget_day b USING (shop_id, date) GROUP BY ALL
