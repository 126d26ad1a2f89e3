-- uses: table_rows
SELECT table_name, coalesce(len(contents), 0) AS row_count,
       coalesce(len(contents) - len(list_distinct(contents)), 0) AS duplicate_rows
FROM table_rows
