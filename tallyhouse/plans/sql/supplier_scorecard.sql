-- uses: purchases
SELECT supplier_key, supplier_id, supplier_name, rating, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, 100 * avg(1 - delay_flag) AS on_time_pct,
       avg(delay_days) AS avg_delay_days, avg(lead_time_days) AS avg_lead_time,
       stddev_samp(lead_time_days) AS lead_time_std
FROM purchases GROUP BY ALL
