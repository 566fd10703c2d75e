SELECT shop_id, item_name, list_sort(list(DISTINCT sku) FILTER (WHERE sku IS NOT NULL)) AS skus,
  count(*) AS lines, count(*) FILTER (WHERE sku IS NULL) AS missing_sku_lines
  FROM raw GROUP BY shop_id, item_name HAVING count(DISTINCT sku) >= 2
