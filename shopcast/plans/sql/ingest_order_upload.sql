SELECT line_seq, shop_id, upload_id,
  dense_rank() OVER (PARTITION BY shop_id ORDER BY upload_id)::INTEGER AS version,
  row_number() OVER (PARTITION BY shop_id, upload_id ORDER BY line_seq) AS snapshot_pos
FROM raw
