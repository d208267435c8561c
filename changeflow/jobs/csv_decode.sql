-- Every field of every record of every data message, copies once (DuckDB).
, once AS (SELECT DISTINCT ON (batch_index, record_pos) * FROM decoded ORDER BY batch_index, record_pos, received_at, table_name),
vals AS (
  SELECT batch_index, table_name, CAST(record_pos AS INTEGER) AS record_pos,
         unnest(fields) AS value, CAST(generate_subscripts(fields, 1) AS INTEGER) AS field_pos
  FROM once
)
SELECT v.batch_index, v.table_name, v.record_pos, v.field_pos, f.field_name, v.value
FROM vals v LEFT JOIN source_fields f ON f.table_name = v.table_name AND f.position = v.field_pos
