-- Columns with several dictionary entries, the winner and conflicts (DuckDB).
SELECT table_name, columnname, CAST(count(*) AS INTEGER) AS entries, min(entry_no) AS winning_entry_no,
       count(DISTINCT (keyflag, abaptype, md_domname, try_cast(trim(abaplen) AS INTEGER),
                       try_cast(trim(outputlen) AS INTEGER))) > 1 AS conflicting
FROM source_dictionary
WHERE columnname NOT IN ('.INCLUDE', '.APPEND')
GROUP BY table_name, columnname
HAVING count(*) >= 2
