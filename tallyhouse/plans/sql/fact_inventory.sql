-- uses: stock
SELECT row_number() OVER () AS inventory_key, product_key, warehouse_key, supplier_key,
       current_stock, reorder_level
FROM stock
