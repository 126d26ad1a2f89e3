-- uses: kpi_views
SELECT logistics_cost_pct FROM kpi_views
