-- Messages of configured tables tagged with their cleansing options (DuckDB).
SELECT m.batch_index, m.table_name, m.kind, m.received_at, s.mode, s.alpha_conversion,
       s.alpha_columns, s.insert_timestamp
FROM change_messages m JOIN settings s USING (table_name)
