-- uses: table_rows
WITH cells AS (
    SELECT table_name, column_name,
           CASE WHEN (content ->> column_name) NOT IN ('', 'None', 'NA', 'NULL')
                THEN content ->> column_name END AS value
    FROM (
        SELECT table_name, content, unnest(json_keys(content)) AS column_name
        FROM (SELECT table_name, unnest(contents) AS content FROM table_rows)
    )
)
SELECT table_name, row_count,
       count(column_name) - count(value) AS null_cells,
       coalesce(
           sum(length(value)) FILTER (column_name IN ('downtime_reason', 'purchase_order_id')), 0
       )::BIGINT AS text_chars,
       sum(try_cast(value AS DECIMAL(18, 2))) FILTER (column_name IN (
           'current_stock', 'output_quantity', 'quantity', 'historical_demand', 'shipment_cost'
       ))::DOUBLE AS measure_total
FROM (SELECT table_name, coalesce(len(contents), 0) AS row_count FROM table_rows)
LEFT JOIN cells USING (table_name)
WHERE table_name LIKE 'fact%'
GROUP BY table_name, row_count
