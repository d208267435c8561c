-- INSERT_TS of every record of tables configured for it (DuckDB).
SELECT DISTINCT ON (d.batch_index, d.record_pos)
       d.batch_index AS _batch, CAST(d.record_pos AS INTEGER) AS _pos, d.table_name, d.received_at AS INSERT_TS
FROM decoded d
JOIN (SELECT DISTINCT table_name, field_count FROM rules WHERE insert_timestamp) r
  ON r.table_name = d.table_name AND len(d.fields) = r.field_count
ORDER BY d.batch_index, d.record_pos, d.received_at, d.table_name
