SELECT shop_id, try_strptime(date, '%d/%m/%Y')::DATE AS date,
  coalesce(CASE WHEN regexp_full_match(replace(marketing_budget, ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(replace(marketing_budget, ',', '')) AS DOUBLE))
         THEN TRY_CAST(trim(replace(marketing_budget, ',', '')) AS DOUBLE) END, 0.0) AS budget, 'history' AS source
  FROM budget_history WHERE try_strptime(date, '%d/%m/%Y') IS NOT NULL
UNION ALL
SELECT shop_id, try_strptime(left(dates, 10), '%Y-%m-%d')::DATE AS date,
  CASE WHEN isfinite(marketing_budget) THEN marketing_budget ELSE 0.0 END AS budget, 'plan' AS source
  FROM budget_plan WHERE try_strptime(left(dates, 10), '%Y-%m-%d') IS NOT NULL
