-- uses: kpi_views
SELECT on_time_delivery_pct FROM kpi_views
