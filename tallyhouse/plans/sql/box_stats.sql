-- uses: product_delay_downtime, product_lead_stockout, shipments
WITH measured (measure, group_label, value) AS (
    SELECT 'avg_downtime', delay_group, avg_downtime FROM product_delay_downtime
    UNION ALL SELECT 'avg_lead_time', risk_label, avg_lead_time FROM product_lead_stockout
    UNION ALL SELECT 'shipment_cost', 'All', shipment_cost::DOUBLE FROM shipments
    UNION ALL SELECT 'downtime_hours', 'All', downtime_hours::DOUBLE FROM runs
), quartiles AS (
    SELECT measure, group_label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
           quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY ALL
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measured JOIN quartiles USING (measure, group_label)
    WHERE value IS NOT NULL
)
SELECT measure, group_label, count(*) AS value_count, q1, q2, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL
