SELECT (SELECT count(*) FROM raw) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_seq, upload_id) FROM raw)) AS distinct_rows,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_seq, upload_id) FROM raw)) AS repeated_rows
