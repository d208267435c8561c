-- Distinct time values cut to eight characters (DuckDB).
SELECT raw, count(*) AS occurrences, substr(raw, 1, 8) AS cleansed
FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'time_truncate' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
