-- Primary key and clustering columns of every replicable table (DuckDB).
, complete AS (SELECT table_name FROM rules GROUP BY table_name HAVING bool_and(matched)),
keys AS (
  SELECT r.table_name,
         coalesce(list(replace(r.field_name, '/', '_') ORDER BY r.position) FILTER (WHERE r.is_key), []) AS key_columns
  FROM rules r JOIN complete c USING (table_name) GROUP BY r.table_name
)
SELECT table_name, key_columns, key_columns[1:4] AS cluster_columns, len(key_columns) = 0 AS keyless
FROM keys
