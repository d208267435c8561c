-- Rule and writer kind of every column of configured tables (DuckDB).
, with_ts AS (
  SELECT table_name, position, field_name, rule, mode, kind FROM rules
  UNION ALL
  SELECT table_name, max(position) + 1, 'INSERT_TS', 'insert_timestamp', any_value(mode), 'Z'
  FROM rules WHERE insert_timestamp GROUP BY table_name
)
SELECT table_name, position, field_name, rule,
       CASE WHEN rule IN ('iso_timestamp', 'insert_timestamp') THEN 'Z'
            WHEN rule = 'packed_timestamp' AND mode <> 'Passthrough' THEN 'Z'
            ELSE kind END AS kind_out
FROM with_ts
