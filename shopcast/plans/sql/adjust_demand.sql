, recent AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, category_group ORDER BY date DESC) AS r FROM demand),
b AS (
  SELECT shop_id, category_group, ceil(avg(quantity))::BIGINT AS base, max(date) AS last_date
  FROM recent WHERE r <= 28 GROUP BY ALL),
fut AS (
  SELECT shop_id, category_group, base, s AS step, (last_date + INTERVAL (s + 1) DAY)::DATE AS date
  FROM b, range(0, 30) t(s))
SELECT shop_id, category_group, date, step::INTEGER AS step, base,
  ceil(greatest(0.0, base::DOUBLE
    * (CASE WHEN isodow(date) IN (6, 7) THEN 0.85::DOUBLE ELSE 1.0::DOUBLE END)
    * (CASE WHEN month(date) IN (11, 12, 1) THEN 1.15::DOUBLE WHEN month(date) IN (6, 7, 8) THEN 1.05::DOUBLE
            WHEN month(date) IN (3, 4, 5) THEN 0.95::DOUBLE ELSE 1.0::DOUBLE END)
    * (1.0::DOUBLE + 0.1::DOUBLE * sin(2 * pi() * step / 7.0))))::BIGINT AS adjusted
FROM fut
