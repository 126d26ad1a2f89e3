-- uses: fences_in_hundredths
SELECT sku, production_date, output_quantity, downtime_hours, downtime_reason,
       CASE WHEN downtime_hours * 100 < lower_fence THEN 'low' ELSE 'high' END AS side
FROM runs
JOIN fences_in_hundredths ON downtime_hours * 100 NOT BETWEEN lower_fence AND upper_fence
WHERE measure = 'downtime_hours'
