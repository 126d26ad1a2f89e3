-- uses: judged_lines
SELECT file_name, line_no, f[1] AS shipment_id, f[2] AS purchase_order_id, f[3] AS transport_mode,
       f[4]::DECIMAL(10, 2) AS shipment_cost, f[5]::INT AS transit_delay_days
FROM judged_lines WHERE feed = 'logistics' AND loads
