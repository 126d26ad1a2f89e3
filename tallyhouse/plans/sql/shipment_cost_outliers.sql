-- uses: enrich_logistics, fences_in_hundredths
SELECT s.*, CASE WHEN shipment_cost * 100 < lower_fence THEN 'low' ELSE 'high' END AS side
FROM enrich_logistics s
JOIN fences_in_hundredths ON shipment_cost * 100 NOT BETWEEN lower_fence AND upper_fence
WHERE measure = 'shipment_cost'
