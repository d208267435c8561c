-- Distinct ALPHA values without leading zeros (DuckDB).
SELECT raw, count(*) AS occurrences, ltrim(raw, '0') AS cleansed
FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'alpha_conversion' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
