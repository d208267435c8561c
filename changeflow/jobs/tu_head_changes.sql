-- Accepted, typed change records of /NRD/TU_HEAD (DuckDB), copies once.
-- Mode 'Optimize with NULLS' (empty reads as NULL), ALPHA on TU_NUM by its
-- domain; rules, types and length limits follow the table's metadata.
, tu_raw AS (
  SELECT DISTINCT ON (batch_index, record_pos) batch_index, record_pos, received_at, fields AS f
  FROM decoded
  WHERE table_name = '/NRD/TU_HEAD'
  ORDER BY batch_index, record_pos, received_at
),
tu_read AS (
  SELECT batch_index, record_pos, len(f) AS n,
         nullif(f[1], '') AS mandt, nullif(f[2], '') AS tu_num_raw, nullif(f[3], '') AS tu_type,
         nullif(f[4], '') AS carrier, nullif(f[5], '') AS gross_wgt, nullif(f[6], '') AS wgt_unit_raw,
         nullif(f[7], '') AS plan_date_raw, nullif(f[8], '') AS arr_date, nullif(f[9], '') AS dock_time_raw,
         nullif(f[10], '') AS created_raw, nullif(f[11], '') AS changed_raw, nullif(f[12], '') AS seal_count,
         nullif(f[13], '') AS note, nullif(f[14], '') AS table_name_v, nullif(f[15], '') AS op
  FROM tu_raw
),
tu_clean AS (
  SELECT *,
         ltrim(tu_num_raw, '0') AS tu_num,
         replace(wgt_unit_raw, 'undefined', '') AS wgt_unit,
         replace(plan_date_raw, '9999-99-99', '') AS plan_date,
         substr(dock_time_raw, 1, 8) AS dock_time,
         CASE WHEN created_raw IS NULL OR contains(created_raw, '9999-99-99T') THEN NULL
              WHEN regexp_full_match(substr(created_raw, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(substr(created_raw, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS created_at,
         CASE WHEN changed_raw IS NULL OR regexp_full_match(changed_raw, '0+') THEN NULL
              WHEN regexp_full_match(changed_raw, '[0-9]{14}') THEN try_strptime(changed_raw, '%Y%m%d%H%M%S') END AS changed_at
  FROM tu_read
),
tu_checked AS (
  SELECT *,
         n = 15
         AND coalesce(length(mandt), 0) <= 3 AND coalesce(length(tu_num), 0) <= 20
         AND coalesce(length(tu_type), 0) <= 4 AND coalesce(length(carrier), 0) <= 35
         AND coalesce(length(wgt_unit), 0) <= 3 AND coalesce(length(note), 0) <= 255
         AND (gross_wgt IS NULL OR (regexp_full_match(gross_wgt, '-?[0-9]+(\.[0-9]+)?')
              AND length(ltrim(split_part(ltrim(gross_wgt, '-'), '.', 1), '0')) <= 12
              AND length(rtrim(split_part(gross_wgt, '.', 2), '0')) <= 3))
         AND (seal_count IS NULL OR (regexp_full_match(seal_count, '-?[0-9]+') AND try_cast(seal_count AS BIGINT) IS NOT NULL))
         AND (coalesce(plan_date, '') IN ('', '9999-99-99') OR (regexp_full_match(plan_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(plan_date, '%Y-%m-%d') IS NOT NULL))
         AND (coalesce(arr_date, '') IN ('', '9999-99-99') OR (regexp_full_match(arr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(arr_date, '%Y-%m-%d') IS NOT NULL))
         AND (created_raw IS NULL OR contains(created_raw, '9999-99-99T') OR created_at IS NOT NULL)
         AND (changed_raw IS NULL OR regexp_full_match(changed_raw, '0+') OR changed_at IS NOT NULL) AS accepted
  FROM tu_clean
),
tu_changes AS (
  SELECT batch_index AS _batch, record_pos AS _pos,
         mandt AS MANDT, nullif(tu_num, '') AS TU_NUM, tu_type AS TU_TYPE, carrier AS _NRD_CARRIER,
         CAST(gross_wgt AS DECIMAL(15, 3)) AS GROSS_WGT, nullif(wgt_unit, '') AS WGT_UNIT,
         CASE WHEN regexp_full_match(plan_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(plan_date, '%Y-%m-%d') AS DATE) END AS PLAN_DATE,
         CASE WHEN regexp_full_match(arr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(arr_date, '%Y-%m-%d') AS DATE) END AS ARR_DATE,
         nullif(dock_time, '') AS DOCK_TIME, created_at AS CREATED_AT, changed_at AS CHANGED_AT,
         CAST(seal_count AS BIGINT) AS SEAL_COUNT, note AS NOTE, table_name_v AS TABLE_NAME,
         op AS IUUC_OPERATION,
         CASE WHEN op = 'D' THEN 'DELETE' ELSE 'UPSERT' END AS change_type
  FROM tu_checked
  WHERE accepted
),
tu_latest AS (
  SELECT *, row_number() OVER (PARTITION BY MANDT, TU_NUM ORDER BY _batch DESC, _pos DESC) AS rn
  FROM tu_changes
)
