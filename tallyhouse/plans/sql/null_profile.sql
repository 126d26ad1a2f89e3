-- uses: table_rows
SELECT table_name, column_name, count(*) FILTER (content ->> column_name IS NULL) AS null_count,
       count(*) AS row_count
FROM (
    SELECT table_name, content, unnest(json_keys(content)) AS column_name
    FROM (SELECT table_name, unnest(contents) AS content FROM table_rows)
)
GROUP BY ALL
HAVING null_count > 0
