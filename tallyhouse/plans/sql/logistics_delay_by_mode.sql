-- uses: shipments
SELECT transport_mode, count(*) AS shipments,
       count(*) FILTER (transit_delay_days > 0) AS delayed_shipments,
       100 * delayed_shipments / count(*) AS delayed_pct,
       avg(transit_delay_days) AS avg_transit_delay, max(transit_delay_days) AS max_transit_delay
FROM shipments GROUP BY transport_mode
