SELECT c.shop_id, tc.category_group, f.year_month, sum(c.qty)::BIGINT AS units,
  sum(c.price_num * c.qty) AS revenue
FROM cl c JOIN title_cat tc USING (item_name) JOIN feats f USING (order_name)
WHERE f.year_month IS NOT NULL AND c.qty IS NOT NULL AND c.price_num IS NOT NULL GROUP BY ALL
