-- Per table: landed rows, CSV records and KiB (DuckDB).
SELECT table_name, count(*) AS messages, sum(records) AS records, sum(bytes) / 1024.0 AS kib
FROM facts GROUP BY table_name
