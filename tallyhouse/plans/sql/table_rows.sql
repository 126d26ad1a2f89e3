-- Every row of the staged feeds and the facts as JSON, without a fact's own key.
-- uses: fact_inventory, fact_production, fact_purchase, fact_sales_forecast, fact_logistics
SELECT 'stg_inventory' AS table_name, list(to_json(t)) AS contents FROM stg_inventory t
UNION ALL SELECT 'stg_calendar', list(to_json(t)) FROM stg_calendar t
UNION ALL SELECT 'stg_suppliers', list(to_json(t)) FROM stg_suppliers t
UNION ALL SELECT 'stg_production', list(to_json(t)) FROM stg_production t
UNION ALL SELECT 'stg_purchase_orders', list(to_json(t)) FROM stg_purchase_orders t
UNION ALL SELECT 'stg_sales_forecast', list(to_json(t)) FROM stg_sales_forecast t
UNION ALL SELECT 'stg_logistics', list(to_json(t)) FROM stg_logistics t
UNION ALL SELECT 'fact_inventory', list(to_json(t))
          FROM (SELECT * EXCLUDE (inventory_key) FROM fact_inventory) t
UNION ALL SELECT 'fact_production', list(to_json(t))
          FROM (SELECT * EXCLUDE (production_key) FROM fact_production) t
UNION ALL SELECT 'fact_purchase', list(to_json(t))
          FROM (SELECT * EXCLUDE (purchase_fact_key) FROM fact_purchase) t
UNION ALL SELECT 'fact_sales_forecast', list(to_json(t))
          FROM (SELECT * EXCLUDE (sales_forecast_key) FROM fact_sales_forecast) t
UNION ALL SELECT 'fact_logistics', list(to_json(t))
          FROM (SELECT * EXCLUDE (logistics_fact_key) FROM fact_logistics) t
