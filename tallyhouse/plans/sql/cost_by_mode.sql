-- uses: shipments
SELECT transport_mode, count(*) AS shipments,
       (round_even(sum(shipment_cost * 100)::DOUBLE / count(*), 0) / 100)::DECIMAL(10, 2)
           AS avg_cost,
       row_number() OVER (
           ORDER BY sum(shipment_cost * 100)::DOUBLE / count(*) DESC, transport_mode
       ) AS place
FROM shipments GROUP BY transport_mode
