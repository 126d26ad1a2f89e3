-- uses: date_cells, dim_date
SELECT table_name, column_name, day AS missing_day, count(*) AS row_count
FROM date_cells
WHERE day IS NOT NULL AND day NOT IN (SELECT full_date FROM dim_date)
GROUP BY ALL
