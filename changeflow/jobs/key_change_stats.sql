-- Per /NRD/TU_HEAD key: changes, deletes, first/last batch, live (DuckDB).
SELECT MANDT, TU_NUM, count(*) AS changes,
       count(*) FILTER (WHERE change_type = 'DELETE') AS deletes,
       min(_batch) AS first_batch, max(_batch) AS last_batch,
       arg_max(change_type, struct_pack(b := _batch, p := _pos)) = 'UPSERT' AS live
FROM tu_changes
GROUP BY MANDT, TU_NUM
