-- Every date text of the feeds, with the day it names or null.
SELECT text,
       CASE WHEN regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 AND text NOT LIKE '%-0000'
            THEN try_strptime(text, '%d-%m-%Y')::DATE END AS day
FROM (
    SELECT full_date AS text FROM stg_calendar
    UNION SELECT production_date FROM stg_production
    UNION SELECT forecast_date FROM stg_sales_forecast
    UNION SELECT order_date FROM stg_purchase_orders
    UNION SELECT promised_delivery_date FROM stg_purchase_orders
    UNION SELECT actual_delivery_date FROM stg_purchase_orders
)
