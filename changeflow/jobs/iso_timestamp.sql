-- Distinct ISO timestamp values as UTC epoch microseconds (DuckDB).
, iso AS (
  SELECT raw, count(*) AS occurrences,
         raw = '' OR contains(raw, '9999-99-99T') AS placeholder,
         CASE WHEN regexp_full_match(substr(raw, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_us(try_strptime(replace(substr(raw, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S')) END AS micros
  FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE rule = 'iso_timestamp' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY raw
)
SELECT raw, occurrences, CASE WHEN placeholder THEN NULL ELSE micros END AS cleansed,
       placeholder OR micros IS NOT NULL AS valid
FROM iso
