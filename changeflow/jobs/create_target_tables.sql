-- Typed, keyed, clustered target columns of every replicable table (DuckDB).
, complete AS (SELECT table_name FROM rules GROUP BY table_name HAVING bool_and(matched)),
cols AS (
  SELECT r.table_name, r.target_table, r.position, r.field_name, r.kind, r.md_domname, r.rule, r.mode,
         r.abaplen, r.decimals, r.outputlen, coalesce(r.is_key, FALSE) AS is_key
  FROM rules r JOIN complete USING (table_name)
  UNION ALL
  SELECT r.table_name, any_value(r.target_table), max(r.position) + 1, 'INSERT_TS', 'Z', NULL, 'insert_timestamp',
         any_value(r.mode), NULL, NULL, NULL, FALSE
  FROM rules r JOIN complete USING (table_name) WHERE r.insert_timestamp GROUP BY r.table_name
),
typed AS (
  SELECT *,
         CASE WHEN md_domname = 'TZNTSTMPS' OR rule = 'insert_timestamp'
                   OR (rule = 'packed_timestamp' AND mode <> 'Passthrough') THEN 'timestamp'
              WHEN kind IN ('I', 's') THEN 'bigint'
              WHEN kind = 'P' AND abaplen <= 38 THEN 'decimal(' || abaplen || ',' || coalesce(decimals, 0) || ')'
              WHEN kind = 'D' THEN 'date'
              ELSE 'string' END AS target_type,
         sum(CAST(is_key AS INTEGER)) OVER (PARTITION BY table_name ORDER BY position) AS key_rank
  FROM cols
)
SELECT table_name, target_table, CAST(position AS INTEGER) AS position, replace(field_name, '/', '_') AS column_name,
       target_type, CASE WHEN kind IN ('C', 'N', 'X') AND outputlen > 0 THEN outputlen END AS max_length,
       is_key, CAST(CASE WHEN is_key AND key_rank <= 4 THEN key_rank END AS INTEGER) AS cluster_rank
FROM typed
