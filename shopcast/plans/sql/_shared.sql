-- Shared building blocks of the reference queries: clean lines, orders, order
-- features and the gap-free daily series, written plainly with whole-table
-- windows so they state what the Spark jobs compute.
raw AS (SELECT * FROM order_lines),
sku_last AS (
  SELECT shop_id, item_name, arg_max(sku, line_seq) AS last_sku
  FROM raw WHERE sku IS NOT NULL GROUP BY shop_id, item_name),
codes AS (
  SELECT item_name, (dense_rank() OVER (ORDER BY item_name) - 1)::BIGINT AS item_code
  FROM (SELECT DISTINCT item_name FROM raw)),
clean AS (
  SELECT r.line_seq, r.shop_id, r.upload_id, r.order_name,
    last_value(r.created_at IGNORE NULLS) OVER w AS created_at,
    last_value(r.subtotal IGNORE NULLS) OVER w AS subtotal,
    last_value(r.shipping IGNORE NULLS) OVER w AS shipping,
    last_value(r.total IGNORE NULLS) OVER w AS total,
    last_value(r.discount_amount IGNORE NULLS) OVER w AS discount_amount,
    last_value(r.shipping_method IGNORE NULLS) OVER w AS shipping_method,
    last_value(r.payment_method IGNORE NULLS) OVER w AS payment_method,
    last_value(r.province IGNORE NULLS) OVER w AS province,
    last_value(r.province_name IGNORE NULLS) OVER w AS province_name,
    r.cancelled_at, r.refunded_amount, r.order_ref, r.line_item_id, r.email, r.phone,
    r.shipping_address, r.discount_code, r.notes, r.item_name,
    coalesce(r.sku, s.last_sku, 'Unknown') AS sku, r.quantity, r.price, r.line_discount,
    coalesce(r.compare_at_price, 0.0) AS compare_at_price, c.item_code
  FROM raw r
  LEFT JOIN sku_last s USING (shop_id, item_name)
  LEFT JOIN codes c USING (item_name)
  WINDOW w AS (PARTITION BY r.shop_id ORDER BY r.line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cl AS (
  SELECT *,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price_num,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN trunc(TRY_CAST(trim(quantity) AS DOUBLE))::BIGINT END AS qty,
    CASE WHEN regexp_full_match(line_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(line_discount) AS DOUBLE)) THEN TRY_CAST(trim(line_discount) AS DOUBLE) END AS disc_num,
    regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item_trim
  FROM clean),
orders AS (
  SELECT order_name,
    arg_min(shop_id, line_seq) FILTER (WHERE shop_id IS NOT NULL) AS shop_id,
    make_timestamp(epoch_us(try_strptime(arg_min(created_at, line_seq) FILTER (WHERE created_at IS NOT NULL),
                                         '%Y-%m-%d %H:%M:%S %z')) + 7200000000) AS created_local,
    arg_min(subtotal, line_seq) FILTER (WHERE subtotal IS NOT NULL) AS subtotal,
    arg_min(shipping, line_seq) FILTER (WHERE shipping IS NOT NULL) AS shipping,
    arg_min(total, line_seq) FILTER (WHERE total IS NOT NULL) AS total,
    arg_min(discount_amount, line_seq) FILTER (WHERE discount_amount IS NOT NULL) AS discount_amount,
    arg_min(shipping_method, line_seq) FILTER (WHERE shipping_method IS NOT NULL) AS shipping_method,
    arg_min(payment_method, line_seq) FILTER (WHERE payment_method IS NOT NULL) AS payment_method,
    arg_min(province, line_seq) FILTER (WHERE province IS NOT NULL) AS province,
    arg_min(province_name, line_seq) FILTER (WHERE province_name IS NOT NULL) AS province_name,
    arg_min(cancelled_at, line_seq) FILTER (WHERE cancelled_at IS NOT NULL) AS cancelled_at,
    arg_min(refunded_amount, line_seq) FILTER (WHERE refunded_amount IS NOT NULL) AS refunded_amount,
    list(item_trim ORDER BY line_seq) AS item_names,
    list(sku ORDER BY line_seq) AS skus,
    list(item_code ORDER BY line_seq) AS item_codes,
    coalesce(list(price_num ORDER BY line_seq) FILTER (WHERE price_num IS NOT NULL), []::DOUBLE[]) AS prices,
    coalesce(list(compare_at_price ORDER BY line_seq) FILTER (WHERE isfinite(compare_at_price)), []::DOUBLE[]) AS compare_at_prices,
    coalesce(list(qty ORDER BY line_seq) FILTER (WHERE qty IS NOT NULL), []::BIGINT[]) AS quantities,
    coalesce(list(disc_num ORDER BY line_seq) FILTER (WHERE disc_num IS NOT NULL), []::DOUBLE[]) AS line_discounts
  FROM cl GROUP BY order_name),
feats AS (
  SELECT o.*,
    CASE WHEN o.cancelled_at IS NOT NULL THEN 1 ELSE 0 END AS cancelled,
    hour(o.created_local) AS hour, month(o.created_local) AS month, year(o.created_local) AS year,
    dayname(o.created_local) AS day_of_week, strftime(o.created_local, '%Y-%m') AS year_month,
    CASE quarter(o.created_local) WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring' WHEN 3 THEN 'Summer'
      WHEN 4 THEN 'Fall' END AS season,
    h.holiday_name,
    h.holiday_name IS NOT NULL AS is_holiday,
    coalesce(isodow(o.created_local) IN (5, 6), false) AS is_weekend,
    coalesce(list_sum(o.quantities), 0)::BIGINT AS item_count
  FROM orders o LEFT JOIN public_holidays h ON h.holiday_date = o.created_local::DATE),
feats2 AS (
  SELECT *,
    CASE WHEN year IS NOT NULL THEN count(*) OVER (PARTITION BY shop_id, year) END AS yearly_orders,
    CASE WHEN year IS NOT NULL THEN count(*) OVER (PARTITION BY shop_id, year_month) END AS monthly_orders,
    CASE WHEN is_holiday THEN 'Holiday' WHEN is_weekend THEN 'Weekend' END AS day_type
  FROM feats),
dsum AS (
  SELECT shop_id, created_local::DATE AS date, coalesce(sum(total), 0) AS total,
    coalesce(sum(subtotal), 0) AS subtotal, coalesce(sum(item_count), 0)::BIGINT AS item_count,
    count(*) AS orders
  FROM feats WHERE created_local IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT shop_id, unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
  FROM dsum GROUP BY shop_id),
dfill AS (
  SELECT s.shop_id, s.date, coalesce(d.total, 0.0) AS total, coalesce(d.subtotal, 0.0) AS subtotal,
    coalesce(d.item_count, 0)::BIGINT AS item_count, coalesce(d.orders, 0) AS orders
  FROM spine s LEFT JOIN dsum d USING (shop_id, date)),
years AS (
  SELECT unnest(range(year(min(date)), year(max(date)) + 2)) AS y FROM dfill),
events AS (
  SELECT y AS year, 'Valentine''s Day' AS event, make_date(y, 2, 14) AS date FROM years
  UNION ALL SELECT y, 'Mother''s Day', make_date(y, 3, 21) FROM years
  UNION ALL SELECT y, 'Black Friday',
    (make_date(y, 11, 1) + INTERVAL (((3 - (isodow(make_date(y, 11, 1)) - 1) + 7) % 7) + 22) DAY)::DATE FROM years
  UNION ALL SELECT y, 'Christmas', make_date(y, 12, 25) FROM years),
daily AS (
  SELECT d.shop_id, d.date, d.total, d.subtotal, d.item_count,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(d.subtotal) OVER w7 END AS total_7d_avg,
    CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(d.subtotal) OVER w7 END AS total_7d_std,
    CASE WHEN count(*) OVER w30 = 30 THEN avg(d.subtotal) OVER w30 END AS total_30d_avg,
    CASE WHEN count(*) OVER w30 = 30 THEN stddev_samp(d.subtotal) OVER w30 END AS total_30d_std,
    CASE WHEN count(*) OVER w90 = 90 THEN avg(d.subtotal) OVER w90 END AS total_90d_avg,
    CASE WHEN count(*) OVER w90 = 90 THEN stddev_samp(d.subtotal) OVER w90 END AS total_90d_std,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(d.item_count) OVER w7 END AS items_7d_avg,
    CASE WHEN count(*) OVER w30 = 30 THEN avg(d.item_count) OVER w30 END AS items_30d_avg,
    CASE WHEN count(*) OVER w90 = 90 THEN avg(d.item_count) OVER w90 END AS items_90d_avg,
    lag(d.subtotal, 1) OVER w AS total_prev_day, lag(d.subtotal, 7) OVER w AS total_prev_week,
    lag(d.subtotal, 30) OVER w AS total_prev_month, lag(d.subtotal, 90) OVER w AS total_prev_season,
    lag(d.item_count, 1) OVER w AS items_prev_day, lag(d.item_count, 7) OVER w AS items_prev_week,
    lag(d.item_count, 30) OVER w AS items_prev_month, lag(d.item_count, 90) OVER w AS items_prev_season,
    d.subtotal / nullif(lag(d.subtotal, 1) OVER w, 0) - 1 AS total_growth_1d,
    d.subtotal / nullif(lag(d.subtotal, 7) OVER w, 0) - 1 AS total_growth_1w,
    d.subtotal / nullif(lag(d.subtotal, 30) OVER w, 0) - 1 AS total_growth_1m,
    d.subtotal / nullif(lag(d.subtotal, 90) OVER w, 0) - 1 AS total_growth_1s,
    quarter(d.date) AS quarter, dayofyear(d.date) AS day_of_year, weekofyear(d.date) AS week_of_year,
    sin(2 * pi() * (isodow(d.date) - 1) / 7) AS week_sin, cos(2 * pi() * (isodow(d.date) - 1) / 7) AS week_cos,
    sin(2 * pi() * dayofyear(d.date) / 365) AS year_sin, cos(2 * pi() * dayofyear(d.date) / 365) AS year_cos,
    CASE WHEN d.orders > 0 THEN d.subtotal / d.orders END AS avg_order_value,
    CASE WHEN d.orders > 0 THEN d.item_count / d.orders END AS avg_items_per_order,
    (SELECT min(e.date) FROM events e WHERE e.date >= d.date) AS next_event_date
  FROM dfill d
  WINDOW w AS (PARTITION BY d.shop_id ORDER BY d.date),
    w7 AS (PARTITION BY d.shop_id ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
    w30 AS (PARTITION BY d.shop_id ORDER BY d.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
    w90 AS (PARTITION BY d.shop_id ORDER BY d.date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
daily_features AS (
  SELECT d.* EXCLUDE (next_event_date),
    (d.next_event_date - d.date)::INTEGER AS days_to_next_shopping_holiday,
    e.event AS next_shopping_holiday,
    CASE WHEN d.next_event_date - d.date <= 7 THEN 1 ELSE 0 END AS pre_holiday_period
  FROM daily d LEFT JOIN events e ON e.date = d.next_event_date),
budget_hist AS (
  SELECT shop_id, try_strptime(date, '%d/%m/%Y')::DATE AS date,
    CASE WHEN regexp_full_match(replace(marketing_budget, ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(replace(marketing_budget, ',', '')) AS DOUBLE))
         THEN TRY_CAST(trim(replace(marketing_budget, ',', '')) AS DOUBLE) END AS valid_budget
  FROM budget_history),
budget_day AS (
  SELECT shop_id, date, max(coalesce(valid_budget, 0.0)) AS budget
  FROM budget_hist WHERE date IS NOT NULL GROUP BY ALL)
,
vocab AS (
  SELECT string_agg(replace(left(term, length(term) - 1), ' ', ' ?') || '(?:' || right(term, 1) || ')?s?', '|'
                    ORDER BY priority) AS p
  FROM category_terms),
titles AS (
  SELECT t.item_name,
    nullif(regexp_extract(lower(t.item_name), '(?:^|[^\p{L}\p{Nd}_])(' || v.p || ')(?:[^\p{L}\p{Nd}_]|$)', 1), '') AS matched
  FROM (SELECT DISTINCT item_name FROM raw) t, vocab v),
title_cat AS (
  SELECT t.item_name, coalesce(s.category, t.matched) AS category,
    CASE WHEN coalesce(s.category, t.matched) IS NULL
           OR coalesce(s.category, t.matched) IN ('beach mat', 'curtain', 'bag', 'bundle', 'pouch', 'candle')
         THEN 'other' ELSE coalesce(s.category, t.matched) END AS category_group
  FROM titles t LEFT JOIN category_synonyms s ON s.variant = t.matched),
dem_day AS (
  SELECT c.shop_id, tc.category_group,
    make_timestamp(epoch_us(try_strptime(c.created_at, '%Y-%m-%d %H:%M:%S %z')))::DATE AS date,
    sum(c.qty)::BIGINT AS quantity
  FROM cl c JOIN title_cat tc USING (item_name)
  WHERE try_strptime(c.created_at, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL AND c.qty IS NOT NULL
  GROUP BY ALL),
dem_spine AS (
  SELECT shop_id, category_group, unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
  FROM dem_day GROUP BY shop_id, category_group),
demand AS (
  SELECT s.shop_id, s.category_group, s.date, coalesce(d.quantity, 0)::BIGINT AS quantity
  FROM dem_spine s LEFT JOIN dem_day d USING (shop_id, category_group, date))
