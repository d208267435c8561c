-- Last accepted change of every /NRD/TU_HEAD key, deletes included (DuckDB).
SELECT MANDT, TU_NUM, _batch, CAST(_pos AS INTEGER) AS _pos, change_type
FROM tu_latest
WHERE rn = 1
