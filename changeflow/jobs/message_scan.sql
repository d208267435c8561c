-- Every landed row as it is (DuckDB).
SELECT batch_index, table_name, kind, body, received_at FROM change_messages
