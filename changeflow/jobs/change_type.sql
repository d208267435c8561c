-- Records per table and operation code, labelled DELETE or UPSERT (DuckDB).
, shape AS (
  SELECT table_name, count(*) AS n, max(CASE WHEN field_name = 'IUUC_OPERATION' THEN position END) AS op_pos
  FROM source_fields GROUP BY table_name
),
once AS (
  SELECT DISTINCT ON (d.batch_index, d.record_pos) d.table_name, d.fields[s.op_pos] AS operation
  FROM decoded d JOIN shape s USING (table_name)
  WHERE len(d.fields) = s.n AND s.op_pos IS NOT NULL
  ORDER BY d.batch_index, d.record_pos, d.received_at, d.table_name
)
SELECT table_name, operation, CASE WHEN operation = 'D' THEN 'DELETE' ELSE 'UPSERT' END AS change_type,
       count(*) AS records
FROM once GROUP BY 1, 2, 3
