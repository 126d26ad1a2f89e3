-- uses: shipment_cost_outliers, downtime_outliers
SELECT measure, q1 / 100 AS q1, q3 / 100 AS q3,
       lower_fence / 100 AS lower_fence, upper_fence / 100 AS upper_fence,
       outliers, total_rows, 100 * outliers / nullif(total_rows, 0) AS outlier_pct
FROM fences_in_hundredths
JOIN (
    SELECT 'shipment_cost', count(*) FROM shipment_cost_outliers
    UNION ALL SELECT 'downtime_hours', count(*) FROM downtime_outliers
) counted (measure, outliers) USING (measure)
