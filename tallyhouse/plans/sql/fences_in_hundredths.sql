-- Counted in hundredths, quartiles and fences are multiples of 1/8 and so exact as doubles.
-- uses: shipments, runs
SELECT measure, total_rows, q[1] AS q1, q[2] AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT 'shipment_cost', count(*), quantile_cont((shipment_cost * 100)::BIGINT, [0.25, 0.75])
    FROM shipments
    UNION ALL
    SELECT 'downtime_hours', count(*), quantile_cont((downtime_hours * 100)::BIGINT, [0.25, 0.75])
    FROM runs
) measured (measure, total_rows, q)
