-- uses: kpi_values
SELECT * EXCLUDE (sku) FROM kpi_values WHERE sku IS NULL
