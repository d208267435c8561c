-- Every kind-D value as a target date; placeholders NULL, bad values flagged (DuckDB).
, dates AS (
  SELECT coalesce(rule = 'date_sentinel', FALSE) AS datum, raw, count(*) AS occurrences
  FROM (SELECT DISTINCT ON (batch_index, record_pos, position) * FROM all_field_values WHERE kind = 'D' ORDER BY batch_index, record_pos, position, received_at, table_name) GROUP BY 1, 2
),
cleaned AS (SELECT *, CASE WHEN datum THEN replace(raw, '9999-99-99', '') ELSE raw END AS c FROM dates)
SELECT datum, raw, occurrences,
       CASE WHEN c = '' OR c = '9999-99-99' THEN NULL
            WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c, '%Y-%m-%d') AS DATE) END AS target,
       c = '' OR c = '9999-99-99'
         OR (regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(c, '%Y-%m-%d') IS NOT NULL) AS valid
FROM cleaned
