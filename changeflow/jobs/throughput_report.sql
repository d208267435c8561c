-- Each meter command answered from the traffic landed up to its time (DuckDB).
, start AS (SELECT min(received_at) AS t0 FROM change_messages),
parsed AS (
  SELECT command_id, issued_at,
         lower(string_split(command, ' ')[1]) AS m, lower(string_split(command, ' ')[2]) AS u
  FROM meter_commands
),
cmds AS (
  SELECT *, coalesce(m IN ('lines', 'bytes') AND u IN ('second', 'hour', 'total'), FALSE) AS valid,
         (epoch_us(issued_at) - (SELECT epoch_us(t0) FROM start)) / 1e6 AS elapsed_seconds
  FROM parsed
),
totals AS (
  SELECT c.command_id, coalesce(sum(f.records), 0) AS lines, coalesce(sum(f.bytes), 0) / 1024.0 AS kib
  FROM cmds c LEFT JOIN facts f ON f.received_at <= c.issued_at GROUP BY c.command_id
)
SELECT c.command_id, c.valid, CASE WHEN c.valid THEN c.m END AS metric, CASE WHEN c.valid THEN c.u END AS unit,
       c.elapsed_seconds,
       CASE WHEN NOT c.valid THEN NULL
            WHEN c.u = 'total' THEN CASE WHEN c.m = 'lines' THEN CAST(t.lines AS DOUBLE) ELSE t.kib END
            WHEN c.elapsed_seconds <= 0 THEN NULL
            WHEN c.u = 'second' THEN CASE WHEN c.m = 'lines' THEN t.lines ELSE t.kib END / c.elapsed_seconds
            ELSE CASE WHEN c.m = 'lines' THEN t.lines ELSE t.kib END / (c.elapsed_seconds / 3600.0) END AS value
FROM cmds c JOIN totals t USING (command_id)
