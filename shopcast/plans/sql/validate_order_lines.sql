, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY order_name, upload_id ORDER BY line_seq) = 1 AS is_first FROM raw),
flags AS (
  SELECT line_seq, order_name, upload_id, 'bad_quantity' AS problem FROM firsts
  WHERE NOT coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)), false)
  UNION ALL
  SELECT line_seq, order_name, upload_id, 'bad_price' FROM firsts
  WHERE NOT coalesce(regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     AND isfinite(TRY_CAST(trim(price) AS DOUBLE)), false)
  UNION ALL
  SELECT line_seq, order_name, upload_id, 'bad_created_at' FROM firsts
  WHERE is_first AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z') IS NULL
  UNION ALL
  SELECT line_seq, order_name, upload_id, 'missing_total' FROM firsts
  WHERE is_first AND total IS NULL)
SELECT line_seq, problem, order_name, upload_id FROM flags
