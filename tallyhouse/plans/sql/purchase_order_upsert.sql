-- uses: judged_lines
WITH delivered AS (
    SELECT f[1] AS purchase_order_id, f FROM judged_lines
    WHERE feed = 'purchase_orders' AND loads AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stg_purchase_orders ANTI JOIN delivered USING (purchase_order_id)
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5]::INT, f[6], f[7],
       CASE WHEN f[1] IN (SELECT purchase_order_id FROM stg_purchase_orders) THEN 'replaced'
            ELSE 'inserted' END
FROM delivered
