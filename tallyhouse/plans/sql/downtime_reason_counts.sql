-- uses: runs
SELECT downtime_reason, count(*) AS runs, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM runs GROUP BY downtime_reason
