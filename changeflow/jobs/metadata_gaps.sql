-- Fields without a dictionary entry and entries without a field (DuckDB).
SELECT DISTINCT f.table_name, f.field_name AS name, 'field_without_entry' AS issue
FROM source_fields f
WHERE f.field_name NOT IN ('TABLE_NAME', 'IUUC_OPERATION')
  AND NOT EXISTS (SELECT 1 FROM source_dictionary d WHERE d.table_name = f.table_name AND d.columnname = f.field_name)
UNION
SELECT DISTINCT d.table_name, d.columnname AS name, 'entry_without_field' AS issue
FROM source_dictionary d
WHERE d.columnname NOT IN ('.INCLUDE', '.APPEND')
  AND NOT EXISTS (SELECT 1 FROM source_fields f WHERE f.table_name = d.table_name AND f.field_name = d.columnname)
