SELECT table_name, missing_id, count(*) AS orphan_rows
FROM (
    SELECT 'stg_inventory', supplier_id
    FROM stg_inventory ANTI JOIN stg_suppliers USING (supplier_id)
    UNION ALL SELECT 'stg_purchase_orders', supplier_id
              FROM stg_purchase_orders ANTI JOIN stg_suppliers USING (supplier_id)
    UNION ALL SELECT 'stg_logistics', purchase_order_id
              FROM stg_logistics ANTI JOIN stg_purchase_orders USING (purchase_order_id)
) orphans (table_name, missing_id)
GROUP BY ALL
