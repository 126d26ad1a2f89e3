-- uses: purchases
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(*) FILTER (delay_flag = 0) AS on_time_orders, 100 * avg(1 - delay_flag) AS on_time_pct
FROM purchases GROUP BY 1
