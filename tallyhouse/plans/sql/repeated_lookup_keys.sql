-- uses: dim_date
SELECT table_name, key_value, count(*) AS cnt, count(DISTINCT content) AS versions
FROM (
    SELECT 'stg_suppliers', supplier_id, to_json(t) FROM stg_suppliers t
    UNION ALL SELECT 'stg_purchase_orders', purchase_order_id, to_json(t) FROM stg_purchase_orders t
    UNION ALL SELECT 'stg_calendar', full_date::VARCHAR, to_json(t)
              FROM (SELECT * EXCLUDE (date_key) FROM dim_date) t
) keyed (table_name, key_value, content)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING cnt > 1
