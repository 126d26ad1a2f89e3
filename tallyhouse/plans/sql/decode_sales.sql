-- uses: demand
SELECT * EXCLUDE (product_key, date_key) FROM demand
