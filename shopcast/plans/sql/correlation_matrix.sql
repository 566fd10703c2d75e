SELECT 'subtotal' AS col_a, 'subtotal' AS col_b,
  CASE WHEN stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND subtotal IS NOT NULL) > 0
        AND stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND subtotal IS NOT NULL) > 0
       THEN corr(subtotal, subtotal) END AS corr FROM feats
UNION ALL SELECT 'subtotal' AS col_a, 'shipping' AS col_b,
  CASE WHEN stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND shipping IS NOT NULL) > 0
        AND stddev_samp(shipping) FILTER (WHERE subtotal IS NOT NULL AND shipping IS NOT NULL) > 0
       THEN corr(subtotal, shipping) END AS corr FROM feats
UNION ALL SELECT 'subtotal' AS col_a, 'total' AS col_b,
  CASE WHEN stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND total IS NOT NULL) > 0
        AND stddev_samp(total) FILTER (WHERE subtotal IS NOT NULL AND total IS NOT NULL) > 0
       THEN corr(subtotal, total) END AS corr FROM feats
UNION ALL SELECT 'subtotal' AS col_a, 'discount_amount' AS col_b,
  CASE WHEN stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND discount_amount IS NOT NULL) > 0
        AND stddev_samp(discount_amount) FILTER (WHERE subtotal IS NOT NULL AND discount_amount IS NOT NULL) > 0
       THEN corr(subtotal, discount_amount) END AS corr FROM feats
UNION ALL SELECT 'subtotal' AS col_a, 'item_count' AS col_b,
  CASE WHEN stddev_samp(subtotal) FILTER (WHERE subtotal IS NOT NULL AND item_count IS NOT NULL) > 0
        AND stddev_samp(item_count) FILTER (WHERE subtotal IS NOT NULL AND item_count IS NOT NULL) > 0
       THEN corr(subtotal, item_count) END AS corr FROM feats
UNION ALL SELECT 'shipping' AS col_a, 'subtotal' AS col_b,
  CASE WHEN stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND subtotal IS NOT NULL) > 0
        AND stddev_samp(subtotal) FILTER (WHERE shipping IS NOT NULL AND subtotal IS NOT NULL) > 0
       THEN corr(shipping, subtotal) END AS corr FROM feats
UNION ALL SELECT 'shipping' AS col_a, 'shipping' AS col_b,
  CASE WHEN stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND shipping IS NOT NULL) > 0
        AND stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND shipping IS NOT NULL) > 0
       THEN corr(shipping, shipping) END AS corr FROM feats
UNION ALL SELECT 'shipping' AS col_a, 'total' AS col_b,
  CASE WHEN stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND total IS NOT NULL) > 0
        AND stddev_samp(total) FILTER (WHERE shipping IS NOT NULL AND total IS NOT NULL) > 0
       THEN corr(shipping, total) END AS corr FROM feats
UNION ALL SELECT 'shipping' AS col_a, 'discount_amount' AS col_b,
  CASE WHEN stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND discount_amount IS NOT NULL) > 0
        AND stddev_samp(discount_amount) FILTER (WHERE shipping IS NOT NULL AND discount_amount IS NOT NULL) > 0
       THEN corr(shipping, discount_amount) END AS corr FROM feats
UNION ALL SELECT 'shipping' AS col_a, 'item_count' AS col_b,
  CASE WHEN stddev_samp(shipping) FILTER (WHERE shipping IS NOT NULL AND item_count IS NOT NULL) > 0
        AND stddev_samp(item_count) FILTER (WHERE shipping IS NOT NULL AND item_count IS NOT NULL) > 0
       THEN corr(shipping, item_count) END AS corr FROM feats
UNION ALL SELECT 'total' AS col_a, 'subtotal' AS col_b,
  CASE WHEN stddev_samp(total) FILTER (WHERE total IS NOT NULL AND subtotal IS NOT NULL) > 0
        AND stddev_samp(subtotal) FILTER (WHERE total IS NOT NULL AND subtotal IS NOT NULL) > 0
       THEN corr(total, subtotal) END AS corr FROM feats
UNION ALL SELECT 'total' AS col_a, 'shipping' AS col_b,
  CASE WHEN stddev_samp(total) FILTER (WHERE total IS NOT NULL AND shipping IS NOT NULL) > 0
        AND stddev_samp(shipping) FILTER (WHERE total IS NOT NULL AND shipping IS NOT NULL) > 0
       THEN corr(total, shipping) END AS corr FROM feats
UNION ALL SELECT 'total' AS col_a, 'total' AS col_b,
  CASE WHEN stddev_samp(total) FILTER (WHERE total IS NOT NULL AND total IS NOT NULL) > 0
        AND stddev_samp(total) FILTER (WHERE total IS NOT NULL AND total IS NOT NULL) > 0
       THEN corr(total, total) END AS corr FROM feats
UNION ALL SELECT 'total' AS col_a, 'discount_amount' AS col_b,
  CASE WHEN stddev_samp(total) FILTER (WHERE total IS NOT NULL AND discount_amount IS NOT NULL) > 0
        AND stddev_samp(discount_amount) FILTER (WHERE total IS NOT NULL AND discount_amount IS NOT NULL) > 0
       THEN corr(total, discount_amount) END AS corr FROM feats
UNION ALL SELECT 'total' AS col_a, 'item_count' AS col_b,
  CASE WHEN stddev_samp(total) FILTER (WHERE total IS NOT NULL AND item_count IS NOT NULL) > 0
        AND stddev_samp(item_count) FILTER (WHERE total IS NOT NULL AND item_count IS NOT NULL) > 0
       THEN corr(total, item_count) END AS corr FROM feats
UNION ALL SELECT 'discount_amount' AS col_a, 'subtotal' AS col_b,
  CASE WHEN stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND subtotal IS NOT NULL) > 0
        AND stddev_samp(subtotal) FILTER (WHERE discount_amount IS NOT NULL AND subtotal IS NOT NULL) > 0
       THEN corr(discount_amount, subtotal) END AS corr FROM feats
UNION ALL SELECT 'discount_amount' AS col_a, 'shipping' AS col_b,
  CASE WHEN stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND shipping IS NOT NULL) > 0
        AND stddev_samp(shipping) FILTER (WHERE discount_amount IS NOT NULL AND shipping IS NOT NULL) > 0
       THEN corr(discount_amount, shipping) END AS corr FROM feats
UNION ALL SELECT 'discount_amount' AS col_a, 'total' AS col_b,
  CASE WHEN stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND total IS NOT NULL) > 0
        AND stddev_samp(total) FILTER (WHERE discount_amount IS NOT NULL AND total IS NOT NULL) > 0
       THEN corr(discount_amount, total) END AS corr FROM feats
UNION ALL SELECT 'discount_amount' AS col_a, 'discount_amount' AS col_b,
  CASE WHEN stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND discount_amount IS NOT NULL) > 0
        AND stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND discount_amount IS NOT NULL) > 0
       THEN corr(discount_amount, discount_amount) END AS corr FROM feats
UNION ALL SELECT 'discount_amount' AS col_a, 'item_count' AS col_b,
  CASE WHEN stddev_samp(discount_amount) FILTER (WHERE discount_amount IS NOT NULL AND item_count IS NOT NULL) > 0
        AND stddev_samp(item_count) FILTER (WHERE discount_amount IS NOT NULL AND item_count IS NOT NULL) > 0
       THEN corr(discount_amount, item_count) END AS corr FROM feats
UNION ALL SELECT 'item_count' AS col_a, 'subtotal' AS col_b,
  CASE WHEN stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND subtotal IS NOT NULL) > 0
        AND stddev_samp(subtotal) FILTER (WHERE item_count IS NOT NULL AND subtotal IS NOT NULL) > 0
       THEN corr(item_count, subtotal) END AS corr FROM feats
UNION ALL SELECT 'item_count' AS col_a, 'shipping' AS col_b,
  CASE WHEN stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND shipping IS NOT NULL) > 0
        AND stddev_samp(shipping) FILTER (WHERE item_count IS NOT NULL AND shipping IS NOT NULL) > 0
       THEN corr(item_count, shipping) END AS corr FROM feats
UNION ALL SELECT 'item_count' AS col_a, 'total' AS col_b,
  CASE WHEN stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND total IS NOT NULL) > 0
        AND stddev_samp(total) FILTER (WHERE item_count IS NOT NULL AND total IS NOT NULL) > 0
       THEN corr(item_count, total) END AS corr FROM feats
UNION ALL SELECT 'item_count' AS col_a, 'discount_amount' AS col_b,
  CASE WHEN stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND discount_amount IS NOT NULL) > 0
        AND stddev_samp(discount_amount) FILTER (WHERE item_count IS NOT NULL AND discount_amount IS NOT NULL) > 0
       THEN corr(item_count, discount_amount) END AS corr FROM feats
UNION ALL SELECT 'item_count' AS col_a, 'item_count' AS col_b,
  CASE WHEN stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND item_count IS NOT NULL) > 0
        AND stddev_samp(item_count) FILTER (WHERE item_count IS NOT NULL AND item_count IS NOT NULL) > 0
       THEN corr(item_count, item_count) END AS corr FROM feats
