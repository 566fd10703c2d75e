SELECT shop_id, item_count, count(*) AS orders FROM feats WHERE total IS NOT NULL GROUP BY ALL
