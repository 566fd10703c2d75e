SELECT shop_id, task, model_type, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  avg(rmse) AS mean_rmse, max(trained_at) AS last_trained_at, count(DISTINCT trained_at) AS retrainings
  FROM training_runs GROUP BY ALL
