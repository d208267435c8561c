-- Batch indexes landed more than once and whether copies agree (DuckDB).
SELECT batch_index, CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT (table_name, kind, body)) = 1 AS consistent,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM change_messages GROUP BY batch_index HAVING count(*) > 1
