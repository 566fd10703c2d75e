SELECT order_name, shop_id, position, item, price FROM (
  SELECT order_name, shop_id, row_number() OVER (PARTITION BY order_name ORDER BY line_seq)::INTEGER AS position,
    item_trim AS item, price_num AS price FROM cl) WHERE price IS NOT NULL
