-- Every source field with its winning dictionary entry (DuckDB).
SELECT table_name, position, field_name, kind, length, decimals, is_key, abaptype, md_domname,
       abaplen, outputlen, technical, matched
FROM catalog
