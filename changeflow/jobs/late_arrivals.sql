-- Rows landing after a row of the same table sent later (DuckDB).
SELECT a.batch_index, a.table_name, a.received_at,
       epoch_us(a.received_at) / 1e6 - epoch_us(min(b.received_at)) / 1e6 AS lag_seconds
FROM (SELECT *, row_number() OVER () AS rid FROM change_messages) a
JOIN change_messages b ON b.table_name = a.table_name AND b.batch_index > a.batch_index
GROUP BY a.rid, a.batch_index, a.table_name, a.received_at
HAVING min(b.received_at) < a.received_at
