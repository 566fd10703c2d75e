SELECT shop_id, year,
  coalesce(sum(total) FILTER (WHERE season = 'Winter'), 0.0) AS winter,
  coalesce(sum(total) FILTER (WHERE season = 'Spring'), 0.0) AS spring,
  coalesce(sum(total) FILTER (WHERE season = 'Summer'), 0.0) AS summer,
  coalesce(sum(total) FILTER (WHERE season = 'Fall'), 0.0) AS fall
  FROM feats WHERE year IS NOT NULL GROUP BY ALL
