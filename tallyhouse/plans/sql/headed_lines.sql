-- The data lines of the lookup files, with their unquoted fields and those of their file's header.
WITH split AS (
    SELECT feed, file_name, line_no, line_text, [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM feed_lines
    WHERE feed IN ('suppliers', 'calendar')
)
SELECT line.feed,
       row_number() OVER (PARTITION BY line.feed ORDER BY line.file_name, line.line_no) AS position,
       head.fields AS names,
       [CASE WHEN field NOT IN ('', 'None', 'NA', 'NULL') THEN field END
        FOR field IN line.fields] AS f
FROM split line
LEFT JOIN split head ON head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no > 1 AND line.line_text <> ''
