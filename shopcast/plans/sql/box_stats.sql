, q AS (
  SELECT shop_id, count(*) AS n, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
    quantile_cont(total, 0.75) AS q3 FROM orders WHERE total IS NOT NULL GROUP BY shop_id)
SELECT q.shop_id, q.n, q.q1, q.median, q.q3,
  min(o.total) FILTER (WHERE o.total >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(o.total) FILTER (WHERE o.total <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE o.total < q.q1 - 1.5 * (q.q3 - q.q1) OR o.total > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN orders o ON o.shop_id = q.shop_id AND o.total IS NOT NULL
GROUP BY q.shop_id, q.n, q.q1, q.median, q.q3
