-- Data messages only, copies included (DuckDB).
SELECT batch_index, table_name, kind, body, received_at FROM change_messages WHERE kind IS DISTINCT FROM 'Element'
