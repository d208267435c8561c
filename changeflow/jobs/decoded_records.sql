-- Shared prelude for the reference SQL of the replication jobs (DuckDB).
-- Decodes every data message into records with 1-based positions and their
-- field values: records split at LF (or CRLF) outside quotes, blank lines
-- dropped, fields split at commas outside quotes, quotes removed and
-- doubled quotes undoubled. Continue with ", name AS (...) SELECT ...".
WITH data_messages AS (
  SELECT batch_index, table_name, kind, body, received_at
  FROM change_messages
  WHERE kind IS DISTINCT FROM 'Element'
),
record_lists AS (
  SELECT batch_index, table_name, received_at,
         list_filter(
           list_transform(regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+'),
                          lambda x: regexp_replace(x, '\r$', '')),
           lambda x: x <> '') AS rl
  FROM data_messages
),
records AS (
  SELECT batch_index, table_name, received_at,
         unnest(rl) AS record, generate_subscripts(rl, 1) AS record_pos
  FROM record_lists
),
decoded AS (
  SELECT batch_index, table_name, received_at, record_pos,
         list_transform(
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM records
)
