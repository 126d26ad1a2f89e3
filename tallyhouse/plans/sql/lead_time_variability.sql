-- uses: kpi_views
SELECT avg_lead_time, lead_time_variability FROM kpi_views
