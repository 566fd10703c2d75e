SELECT shop_id, season, count(*) AS orders, avg(total) AS mean_total,
  coalesce(sum(total), 0.0) AS revenue FROM feats WHERE season IS NOT NULL GROUP BY ALL
