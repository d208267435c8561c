-- Column catalogue and cleansing rule of every configured column (DuckDB).
-- Continue with ", name AS (...) SELECT ..." after decoded_records.sql.
-- all_field_values holds every copy; a job keeps, per (batch, record,
-- field), the value of the copy that landed first among the values it uses.
, first_entries AS (
  SELECT table_name, columnname,
         arg_min(keyflag, entry_no) AS keyflag, arg_min(abaptype, entry_no) AS abaptype,
         arg_min(md_domname, entry_no) AS md_domname, arg_min(abaplen, entry_no) AS abaplen,
         arg_min(outputlen, entry_no) AS outputlen
  FROM source_dictionary
  WHERE columnname NOT IN ('.INCLUDE', '.APPEND')
  GROUP BY table_name, columnname
),
catalog AS (
  SELECT f.table_name, f.position, f.field_name, f.kind, f.length, CAST(f.decimals AS INTEGER) AS decimals,
         f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') AS technical,
         CASE WHEN f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') THEN FALSE ELSE e.keyflag = 'X' END AS is_key,
         CASE WHEN f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') THEN 'CHAR' ELSE e.abaptype END AS abaptype,
         CASE WHEN f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') THEN 'SAP_DI' ELSE e.md_domname END AS md_domname,
         CASE WHEN f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') THEN NULL ELSE try_cast(trim(e.abaplen) AS INTEGER) END AS abaplen,
         CASE WHEN f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') THEN NULL ELSE try_cast(trim(e.outputlen) AS INTEGER) END AS outputlen,
         f.field_name IN ('TABLE_NAME', 'IUUC_OPERATION') OR e.columnname IS NOT NULL AS matched
  FROM source_fields f
  LEFT JOIN first_entries e ON e.table_name = f.table_name AND e.columnname = f.field_name
),
settings AS (
  SELECT table_name, mode, alpha_conversion, insert_timestamp, target_dataset, target_table,
         CASE WHEN alpha_conversion
              THEN list_filter(list_transform(string_split(alpha_conversion_fields, ','), lambda x: trim(x)), lambda x: x <> '')
              ELSE [] END AS alpha_columns
  FROM replication_settings
),
rules AS (
  SELECT c.*, s.mode, s.alpha_conversion, s.insert_timestamp, s.target_table,
         CASE WHEN NOT c.matched THEN NULL
              WHEN c.md_domname = 'TZNTSTMPS' THEN 'iso_timestamp'
              WHEN c.md_domname = 'MEINS' THEN 'unit_cleanup'
              WHEN c.md_domname IN ('/SCMB/TMDL_TZNTSTMPS', '/SCWM/DO_TIMESTAMP_WH') THEN 'packed_timestamp'
              WHEN c.md_domname = 'DATUM' THEN 'date_sentinel'
              WHEN c.abaptype = 'TIMS' THEN 'time_truncate'
              WHEN s.alpha_conversion AND (c.md_domname = '/SCWM/DO_TU_NUM' OR list_contains(s.alpha_columns, c.field_name))
              THEN 'alpha_conversion'
              ELSE 'none' END AS rule,
         count(*) OVER (PARTITION BY c.table_name) AS field_count
  FROM catalog c JOIN settings s USING (table_name)
),
all_field_values AS (
  SELECT d.batch_index, d.table_name, d.record_pos, d.received_at, r.position, r.field_name, r.rule, r.kind,
         d.fields[r.position] AS raw
  FROM decoded d
  JOIN rules r ON r.table_name = d.table_name AND len(d.fields) = r.field_count
)
