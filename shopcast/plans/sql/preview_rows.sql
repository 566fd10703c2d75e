SELECT upload_id, rank, line_seq, order_name, created_at, item_name, quantity, price FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_seq)::INTEGER AS rank FROM raw) WHERE rank <= 5
