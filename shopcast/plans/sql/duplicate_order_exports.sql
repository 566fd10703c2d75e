SELECT order_name, min(shop_id) AS shop_id, list_sort(list(DISTINCT upload_id)) AS upload_ids,
  count(DISTINCT upload_id)::INTEGER AS files, count(*) AS lines FROM raw GROUP BY order_name
  HAVING count(DISTINCT upload_id) >= 2
