SELECT shop_id, year, count(*) AS orders, coalesce(sum(total), 0.0) AS revenue FROM feats WHERE year IS NOT NULL GROUP BY ALL
