-- Rejected records of complete configured tables with every failing check (DuckDB).
SELECT DISTINCT table_name, batch_index, CAST(record_pos AS INTEGER) AS record_pos, column_name, reason, raw_value
FROM (SELECT * EXCLUDE (received_at) FROM count_failures
      UNION ALL SELECT * EXCLUDE (received_at) FROM value_failures)
