-- uses: extract_cells
WITH sizes AS (
    SELECT feed, count(place) AS row_count,
           count(place) - count(DISTINCT cells) FILTER (place IS NOT NULL) AS duplicate_rows
    FROM (SELECT feed, place, list(cell ORDER BY column_name) AS cells FROM extract_cells GROUP BY ALL)
    GROUP BY feed
),
known AS (
    SELECT column_name AS target, cell FROM extract_cells
    WHERE feed IN ('suppliers', 'calendar')
       OR feed = 'fact_purchase' AND column_name = 'purchase_fact_key'
    UNION SELECT 'transport_mode_key', unnest(['1', '2', '3', '4'])
),
unmatched AS (
    SELECT feed, column_name, count(cell) AS unmatched_rows
    FROM (SELECT *, regexp_replace(column_name, '.*_date_key', 'date_key') AS target FROM extract_cells)
    ANTI JOIN known USING (target, cell)
    WHERE target IN ('date_key', 'supplier_key', 'transport_mode_key', 'purchase_fact_key')
    GROUP BY ALL
)
SELECT feed, column_name, row_count, duplicate_rows, row_count - count(cell) AS null_count,
       coalesce(any_value(unmatched.unmatched_rows), 0) AS unmatched_rows
FROM extract_cells JOIN sizes USING (feed) LEFT JOIN unmatched USING (feed, column_name)
GROUP BY feed, column_name, row_count, duplicate_rows
