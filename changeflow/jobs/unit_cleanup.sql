-- Distinct unit-domain values with 'undefined' removed (DuckDB).
SELECT raw, count(*) AS occurrences, replace(raw, 'undefined', '') AS cleansed
FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'unit_cleanup' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
