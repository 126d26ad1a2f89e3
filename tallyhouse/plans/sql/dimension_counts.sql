-- uses: dim_product, dim_supplier, dim_date, dim_warehouse, dim_transport_mode
SELECT (SELECT count(*) FROM dim_product) AS products,
       (SELECT count(*) FROM dim_supplier) AS suppliers,
       (SELECT count(*) FROM dim_date) AS dates,
       (SELECT count(*) FROM dim_warehouse) AS warehouses,
       (SELECT count(*) FROM dim_transport_mode) AS transport_modes
