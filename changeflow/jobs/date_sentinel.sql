-- Distinct date-domain values with '9999-99-99' removed (DuckDB).
SELECT raw, count(*) AS occurrences, replace(raw, '9999-99-99', '') AS cleansed
FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'date_sentinel' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
