-- uses: runs
SELECT production_id, sku, production_date, output_quantity, downtime_hours, downtime_reason
FROM runs WHERE downtime_hours > 5.83
