-- uses: downtime_outliers
SELECT downtime_reason, count(*) AS outlier_runs,
       row_number() OVER (ORDER BY count(*) DESC, downtime_reason) AS place
FROM downtime_outliers GROUP BY downtime_reason
