, ok AS (SELECT * FROM training_runs WHERE status = 'ok' AND artifact_path IS NOT NULL),
latest_sales AS (
  SELECT shop_id, task, model_type, NULL::VARCHAR AS category, run_id, trained_at, artifact_path FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, model_type ORDER BY trained_at DESC, run_id DESC) AS r
    FROM ok WHERE task = 'sales') WHERE r = 1),
dem AS (SELECT *, lower(trim(category)) AS cat FROM ok WHERE task = 'demand'),
newest AS (SELECT shop_id, model_type, max(trained_at) AS trained_at FROM dem GROUP BY ALL),
latest_demand AS (
  SELECT shop_id, task, model_type, cat AS category, run_id, trained_at, artifact_path FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.shop_id, d.model_type, d.cat ORDER BY d.run_id DESC) AS r
    FROM dem d JOIN newest n USING (shop_id, model_type, trained_at)) WHERE r = 1)
SELECT * FROM latest_sales UNION ALL SELECT * FROM latest_demand
