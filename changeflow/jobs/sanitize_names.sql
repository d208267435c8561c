-- Target name of every field and whether it collides in its table (DuckDB).
SELECT table_name, position, field_name, replace(field_name, '/', '_') AS column_name,
       count(*) OVER (PARTITION BY table_name, replace(field_name, '/', '_')) > 1 AS collides
FROM source_fields
