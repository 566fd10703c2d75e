SELECT column_name, ordinal_position::INTEGER AS position,
  CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'HUGEINT')
         OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'other' END AS kind
FROM information_schema.columns WHERE table_name = 'order_lines'
