-- Current /NRD/TU_HEAD: live keys with their last accepted change (DuckDB).
SELECT MANDT, TU_NUM, TU_TYPE, _NRD_CARRIER, GROSS_WGT, WGT_UNIT, PLAN_DATE, ARR_DATE, DOCK_TIME,
       CREATED_AT, CHANGED_AT, SEAL_COUNT, NOTE, TABLE_NAME, IUUC_OPERATION
FROM tu_latest
WHERE rn = 1 AND change_type = 'UPSERT'
