SELECT shop_id, item_count, avg(total) AS mean_total FROM feats WHERE total IS NOT NULL GROUP BY ALL
