, stacked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY upload_id DESC, line_seq) AS snapshot_pos FROM raw),
files AS (SELECT shop_id, count(DISTINCT upload_id)::INTEGER AS version FROM raw GROUP BY ALL),
oldest_sku AS (
  SELECT shop_id, item_name, arg_max(sku, snapshot_pos) AS sku FROM stacked WHERE sku IS NOT NULL GROUP BY ALL)
SELECT s.line_seq, s.shop_id, f.version, s.snapshot_pos,
  last_value(s.created_at IGNORE NULLS) OVER w AS created_at,
  last_value(s.subtotal IGNORE NULLS) OVER w AS subtotal,
  last_value(s.total IGNORE NULLS) OVER w AS total,
  coalesce(s.sku, o.sku, 'Unknown') AS sku, s.quantity, tc.category_group
FROM stacked s JOIN files f ON f.shop_id = s.shop_id
LEFT JOIN oldest_sku o ON o.shop_id = s.shop_id AND o.item_name = s.item_name
JOIN title_cat tc ON tc.item_name = s.item_name
WINDOW w AS (PARTITION BY s.shop_id ORDER BY s.snapshot_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
