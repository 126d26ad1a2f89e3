-- uses: date_cells
SELECT table_name, column_name, date_text, count(*) AS row_count
FROM date_cells WHERE day IS NULL GROUP BY ALL
