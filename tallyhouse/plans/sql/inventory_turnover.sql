-- uses: kpi_views
SELECT inventory_turnover FROM kpi_views
