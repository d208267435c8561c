-- Records per table and field count against the expected count (DuckDB).
, once AS (SELECT DISTINCT ON (batch_index, record_pos) table_name, len(fields) AS field_count FROM decoded ORDER BY batch_index, record_pos, received_at, table_name),
expected AS (SELECT table_name, CAST(count(*) AS INTEGER) AS expected FROM source_fields GROUP BY table_name)
SELECT o.table_name, CAST(o.field_count AS INTEGER) AS field_count, e.expected, count(*) AS records
FROM once o LEFT JOIN expected e USING (table_name)
GROUP BY o.table_name, o.field_count, e.expected
