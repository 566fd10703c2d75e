SELECT shop_id, year_month, count(*) AS orders, coalesce(sum(total), 0.0) AS revenue FROM feats WHERE year_month IS NOT NULL GROUP BY ALL
