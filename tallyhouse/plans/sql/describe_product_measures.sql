-- uses: product_delay_downtime, product_lead_stockout
SELECT measure, group_label, count(*) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (
    SELECT 'avg_delay', 'All', avg_delay FROM product_delay_downtime
    UNION ALL SELECT 'avg_downtime', 'All', avg_downtime FROM product_delay_downtime
    UNION ALL SELECT 'avg_lead_time', risk_label, avg_lead_time FROM product_lead_stockout
) measured (measure, group_label, value)
WHERE value IS NOT NULL
GROUP BY ALL
