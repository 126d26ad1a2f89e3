-- uses: purchases
SELECT count(*) AS order_count, count(*) FILTER (delay_flag = 1) AS delayed_orders,
       avg(lead_time_days) AS avg_lead_time, avg(delay_days) AS avg_delay_days
FROM purchases
