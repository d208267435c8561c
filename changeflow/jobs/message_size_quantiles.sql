-- Per table: data messages (copies once), largest body and the sizes at
-- ranks ceil(q * n) of the sorted sizes (DuckDB).
, sizes AS (
  SELECT batch_index, table_name, bytes
  FROM (SELECT DISTINCT ON (batch_index) * FROM facts ORDER BY batch_index, received_at, table_name)
  WHERE kind IS DISTINCT FROM 'Element'
),
sorted AS (
  SELECT table_name, count(*) AS n, max(bytes) AS max_bytes, list_sort(list(bytes)) AS s
  FROM sizes GROUP BY table_name
)
SELECT table_name, n AS messages, max_bytes,
       s[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, s[CAST(ceil(0.9 * n) AS BIGINT)] AS p90,
       s[CAST(ceil(0.99 * n) AS BIGINT)] AS p99
FROM sorted
