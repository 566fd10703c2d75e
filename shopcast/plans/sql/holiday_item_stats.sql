, pl AS (
  SELECT e.*, f.year, f.is_holiday, f.holiday_name FROM (
    SELECT order_name, shop_id, item_trim AS item, price_num AS price FROM cl WHERE price_num IS NOT NULL) e
  JOIN feats f USING (order_name)),
means AS (SELECT shop_id, item, year, avg(price) AS mean_price FROM pl WHERE year IS NOT NULL GROUP BY ALL),
shop_years AS (SELECT DISTINCT shop_id, year FROM pl WHERE year IS NOT NULL),
items AS (SELECT DISTINCT shop_id, item FROM pl WHERE year IS NOT NULL),
ypm AS (
  SELECT i.shop_id, i.item, y.year, coalesce(m.mean_price, 0.0) AS mean_price
  FROM items i JOIN shop_years y USING (shop_id) LEFT JOIN means m USING (shop_id, item, year)),
yoy AS (
  SELECT shop_id, item, year,
    (mean_price / nullif(lag(mean_price) OVER (PARTITION BY shop_id, item ORDER BY year), 0) - 1) * 100 AS pct_change,
    row_number() OVER (PARTITION BY shop_id, item ORDER BY year) AS i
  FROM ypm),
hl AS (SELECT * FROM pl WHERE is_holiday)
SELECT holiday_name, item, count(*) AS quantity_sold,
  round_even(avg(price), 2) AS mean_price, round_even(sum(price), 2) AS total_price FROM hl GROUP BY ALL
