SELECT row_number() OVER (ORDER BY supplier_id, supplier_name, location, rating) AS supplier_key, *
FROM (SELECT DISTINCT * FROM stg_suppliers WHERE supplier_id IS NOT NULL)
