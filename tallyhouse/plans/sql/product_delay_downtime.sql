-- uses: purchases, runs
SELECT *,
       CASE WHEN avg_delay > median(avg_delay) OVER () THEN 'High Delay' ELSE 'Low Delay' END
           AS delay_group
FROM (SELECT sku, sum(delay_days)::DOUBLE / count(*) AS avg_delay FROM purchases GROUP BY sku)
JOIN (
    SELECT sku,
           sum((downtime_hours * 100)::INT)::DOUBLE / (100 * count(downtime_hours)) AS avg_downtime
    FROM runs GROUP BY sku
) USING (sku)
