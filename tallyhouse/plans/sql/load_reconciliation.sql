-- uses: purchases
WITH staged (table_name, missing, dates, supplier_id, order_id) AS (
    SELECT 'stg_inventory',
           sku || warehouse_id || supplier_id || current_stock || reorder_level IS NULL,
           []::VARCHAR[], supplier_id, NULL
    FROM stg_inventory
    UNION ALL
    SELECT 'stg_production', sku || production_date || output_quantity IS NULL,
           [production_date], NULL, NULL
    FROM stg_production
    UNION ALL
    SELECT 'stg_purchase_orders',
           sku || supplier_id || order_date
               || promised_delivery_date || actual_delivery_date IS NULL,
           [order_date, promised_delivery_date, actual_delivery_date], supplier_id, NULL
    FROM stg_purchase_orders
    UNION ALL
    SELECT 'stg_sales_forecast', sku || forecast_date IS NULL, [forecast_date], NULL, NULL
    FROM stg_sales_forecast
    UNION ALL
    SELECT 'stg_logistics', purchase_order_id || transport_mode || shipment_cost IS NULL,
           [], NULL, purchase_order_id
    FROM stg_logistics
), judged AS (
    SELECT table_name, CASE
        WHEN missing THEN 'missing_value'
        WHEN EXISTS (FROM unnest(dates) d (text) JOIN date_texts USING (text) WHERE day IS NULL)
            THEN 'bad_date'
        WHEN EXISTS (FROM unnest(dates) d (text)
                     WHERE text NOT IN (SELECT text FROM calendar_texts))
            THEN 'outside_calendar'
        WHEN supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
            THEN 'unknown_supplier'
        WHEN order_id IS NOT NULL AND NOT EXISTS (FROM purchases WHERE purchase_order_id = order_id)
            THEN 'no_purchase'
        ELSE 'loaded' END AS outcome
    FROM staged
)
SELECT table_name, outcome, count(*) AS staged_rows FROM judged GROUP BY ALL
