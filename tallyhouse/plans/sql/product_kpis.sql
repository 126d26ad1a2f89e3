-- uses: kpi_values
SELECT * EXCLUDE (product_key) FROM dim_product LEFT JOIN kpi_values USING (sku)
