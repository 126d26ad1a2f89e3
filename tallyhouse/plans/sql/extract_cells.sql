-- Every value of the extracts and their lookup files, typed and then written as text again.
WITH layouts(feed, names) AS (VALUES
    ('fact_purchase', ['purchase_fact_key', 'product_key', 'supplier_key', 'order_date_key',
                       'promised_date_key', 'actual_date_key', 'quantity']),
    ('fact_logistics', ['logistics_fact_key', 'purchase_fact_key', 'transport_mode_key',
                        'shipment_cost', 'transit_delay_days']),
    ('fact_sales_forecast', ['sales_forecast_key', 'product_key', 'date_key', 'historical_demand',
                             'forecasted_demand']),
    ('fact_production', ['production_key', 'product_key', 'date_key', 'output_quantity',
                         'downtime_hours', 'downtime_reason']),
    ('fact_inventory', ['inventory_key', 'product_key', 'warehouse_key', 'supplier_key',
                        'current_stock', 'reorder_level']),
    ('suppliers', ['supplier_key', 'supplier_id', 'supplier_name', 'location', 'rating']),
    ('calendar', ['date_key', 'date', 'year', 'quarter', 'month', 'week'])
),
split AS (
    SELECT feed, file_name, line_no, line_text, [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM extract_lines
),
lines AS (
    SELECT line.feed, head.fields AS header, line.fields,
           row_number() OVER (PARTITION BY line.feed ORDER BY line.file_name, line.line_no) AS place
    FROM split line
    LEFT JOIN split head ON head.file_name = line.file_name AND head.line_no = 1
    WHERE line.line_no > 1 AND line.line_text <> ''
),
texts AS (
    SELECT feed, column_name, place, fields[list_position(header, column_name)] AS field,
           regexp_extract(field, '^-?[0-9]+$') AS whole,
           regexp_extract(field, '^-?[0-9]+(\.[0-9]+)?$') AS fraction,
           regexp_extract(field, '^([0-9]{1,2}[-/]){2}[0-9]{4}$') AS day_first
    FROM (SELECT feed, unnest(names) AS column_name FROM layouts) LEFT JOIN lines USING (feed)
)
SELECT feed, column_name, place, CASE
    WHEN feed IN ('suppliers', 'calendar') AND suffix(column_name, '_key') THEN place::TEXT
    WHEN field IN ('', 'None', 'NA', 'NULL') THEN NULL
    WHEN column_name IN ('downtime_reason', 'supplier_id', 'supplier_name', 'location') THEN field
    WHEN column_name = 'date' THEN try_strptime(day_first, ['%d-%m-%Y', '%d/%m/%Y'])::DATE::TEXT
    WHEN column_name = 'rating' THEN try_cast(fraction AS DOUBLE)::TEXT
    WHEN column_name = 'shipment_cost' THEN try_cast(fraction AS DECIMAL(10, 2))::TEXT
    WHEN column_name = 'downtime_hours' THEN try_cast(fraction AS DECIMAL(5, 2))::TEXT
    WHEN suffix(column_name, '_key') THEN try_cast(whole AS BIGINT)::TEXT
    ELSE try_cast(whole AS INT)::TEXT
END AS cell
FROM texts
