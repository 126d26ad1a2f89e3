-- uses: runs
SELECT downtime_reason, count(*) AS runs, sum(downtime_hours)::DECIMAL(20, 2) AS hours_lost,
       sum(output_quantity)::BIGINT AS output_units,
       hours_lost::DOUBLE / nullif(output_units, 0) AS downtime_ratio
FROM runs GROUP BY downtime_reason
