-- Distinct packed timestamps: Passthrough text, Optimize microseconds (DuckDB).
, packed AS (
  SELECT raw, count(*) AS occurrences,
         raw = '' OR regexp_full_match(raw, '0+') AS placeholder,
         CASE WHEN regexp_full_match(raw, '[0-9]{14}') THEN epoch_us(try_strptime(raw, '%Y%m%d%H%M%S')) END AS micros
  FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'packed_timestamp' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
)
SELECT raw, occurrences, CASE WHEN raw = '0' THEN '' ELSE raw END AS passthrough,
       CASE WHEN placeholder THEN NULL ELSE micros END AS optimized,
       placeholder OR micros IS NOT NULL AS valid
FROM packed
