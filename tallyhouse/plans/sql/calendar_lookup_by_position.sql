-- uses: headed_lines
SELECT position AS date_key,
       try_strptime(
           regexp_extract(f[list_position(names, 'date')], '^([0-9]{1,2}[-/]){2}[0-9]{4}$'),
           ['%d-%m-%Y', '%d/%m/%Y']
       )::DATE AS full_date,
       parts[1] AS year, parts[2] AS quarter, parts[3] AS month, parts[4] AS week, parts[5] AS day,
       f[list_position(names, 'day_of_week')] AS day_of_week
FROM (
    SELECT *, [
        try_cast(regexp_extract(f[list_position(names, part)], '^-?[0-9]+$') AS INT)
        FOR part IN ['year', 'quarter', 'month', 'week', 'day']
    ] AS parts
    FROM headed_lines WHERE feed = 'calendar'
)
