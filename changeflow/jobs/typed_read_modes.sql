-- ZSD_ORD_HDR_NO records as the NULLS mode reads them, copies once (DuckDB).
, once AS (
  SELECT DISTINCT ON (batch_index, record_pos) batch_index, record_pos, received_at, fields AS f
  FROM decoded WHERE table_name = 'ZSD_ORD_HDR_NO' AND len(fields) = 13
  ORDER BY batch_index, record_pos, received_at
)
SELECT batch_index AS _batch, CAST(record_pos AS INTEGER) AS _pos,
       nullif(f[1], '') AS MANDT, nullif(f[2], '') AS ORDER_NO,
       regexp_replace(nullif(f[3], ''), '^0+([0-9])', '\1') AS SOLD_TO,
       nullif(f[4], '') AS ORDER_TYPE, nullif(f[5], '') AS NET_VALUE, nullif(f[6], '') AS CURRENCY,
       nullif(f[7], '') AS DOC_DATE, nullif(f[8], '') AS REQ_TIME, nullif(f[9], '') AS CREATED_TS,
       nullif(f[10], '') AS STATUS,
       CASE WHEN regexp_full_match(f[11], '-?[0-9]+') THEN try_cast(f[11] AS BIGINT) END AS PRIORITY,
       nullif(f[12], '') AS TABLE_NAME, nullif(f[13], '') AS IUUC_OPERATION
FROM once
