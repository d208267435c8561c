-- Each table's ALPHA list and listed names that match no field (DuckDB).
, names AS (SELECT table_name, list(field_name) AS names FROM source_fields GROUP BY table_name)
SELECT s.table_name, s.alpha_columns AS listed,
       list_filter(s.alpha_columns, lambda x: NOT list_contains(coalesce(n.names, []), x)) AS unknown
FROM settings s LEFT JOIN names n USING (table_name)
