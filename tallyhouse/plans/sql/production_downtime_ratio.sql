-- uses: kpi_views
SELECT downtime_ratio FROM kpi_views
