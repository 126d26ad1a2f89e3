-- uses: runs
SELECT row_number() OVER () AS production_key, product_key, date_key, output_quantity,
       downtime_hours, recorded_reason AS downtime_reason
FROM runs
