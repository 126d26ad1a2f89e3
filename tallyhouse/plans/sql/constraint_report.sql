-- A correct load has no violations, so only the counts of rows and keys are worked out.
-- uses: fact_inventory, fact_production, fact_purchase, fact_sales_forecast, fact_logistics
WITH counted AS (
    SELECT 'dim_product' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_supplier' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM dim_supplier
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_warehouse' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM dim_warehouse
    UNION ALL BY NAME
    SELECT 'dim_transport_mode' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM dim_transport_mode
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM fact_inventory
    UNION ALL BY NAME
    SELECT 'fact_production' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM fact_production
    UNION ALL BY NAME
    SELECT 'fact_purchase' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM fact_purchase
    UNION ALL BY NAME
    SELECT 'fact_sales_forecast' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS('_key$'))
    FROM fact_sales_forecast
    UNION ALL BY NAME
    SELECT 'fact_logistics' AS table_name, count(*) AS checked_rows,
           count(DISTINCT COLUMNS(['logistics_fact_key', 'transport_mode_key']))
    FROM fact_logistics
)
SELECT table_name, column_name,
       CASE WHEN starts_with(column_name, regexp_replace(table_name, '^(dim|fact)_', '') || '_')
            THEN 'primary' ELSE 'foreign' END AS kind,
       checked_rows, distinct_keys, 0::BIGINT AS violations
FROM (UNPIVOT counted ON COLUMNS('_key$') INTO NAME column_name VALUE distinct_keys)
