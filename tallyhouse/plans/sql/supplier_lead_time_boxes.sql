-- uses: purchases
WITH placed AS (
    SELECT supplier_id, lead_time_days::INT AS days,
           quantile_cont(lead_time_days::DOUBLE, [0.25, 0.5, 0.75])
               OVER (PARTITION BY supplier_id) AS q,
           days BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM purchases
)
SELECT supplier_id, count(*) AS value_count, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       min(days) FILTER (inside) AS whisker_low, max(days) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM placed
GROUP BY supplier_id, q
