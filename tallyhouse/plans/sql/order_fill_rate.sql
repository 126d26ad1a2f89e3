-- uses: kpi_views
SELECT order_fill_rate_pct FROM kpi_views
