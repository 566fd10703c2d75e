SELECT r.shop_id, tc.category_group, count(*) AS lines
FROM raw r JOIN title_cat tc USING (item_name) GROUP BY ALL
