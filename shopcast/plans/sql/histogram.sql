, span AS (
  SELECT shop_id, CASE WHEN min(total) = max(total) THEN min(total) - 0.5 ELSE min(total) END AS lo,
    CASE WHEN min(total) = max(total) THEN max(total) + 0.5 ELSE max(total) END AS hi
  FROM orders WHERE total IS NOT NULL GROUP BY shop_id),
sw AS (SELECT shop_id, lo, (hi - lo) / 30.0 AS w FROM span),
binned AS (
  SELECT o.shop_id, least(floor((o.total - sw.lo) / sw.w), 29)::INTEGER AS bin
  FROM orders o JOIN sw USING (shop_id) WHERE o.total IS NOT NULL),
grid AS (SELECT shop_id, lo, w, unnest(range(0, 30))::INTEGER AS bin FROM sw)
SELECT g.shop_id, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
  (SELECT count(*) FROM binned b WHERE b.shop_id = g.shop_id AND b.bin = g.bin) AS count
FROM grid g
