SELECT line_item_id, line_seq, upload_id, order_name, item_name, quantity, price FROM (
  SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY upload_id DESC, line_seq DESC) AS r FROM raw)
WHERE r = 1
